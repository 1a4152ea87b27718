"""DataFrame operators: purchase analytics, proximity, clustering, sketches and stores."""
