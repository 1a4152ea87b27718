"""Find secrets in every version of many texts, scanning each distinct content once.

Texts are addressed by their content: a *blob* is the SHA-256 of a text, however
many paths, versions or copies hold it. A ledger keeps, per blob and rule
version, the spans found, also when there are none. A run scans only pairs of
blob and rule version that the ledger lacks, so new files cost their own size
and a changed rule (give it a new version) costs one pass for that rule alone.
Findings are then joined back to all paths with that content.

Built-in DataFrame functions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubspan.llm.frames import stored
from hubspan.session import path_exists, scratch_path


@dataclass(frozen=True)
class Rule:
    """Leftmost matches of ``pattern`` that do not overlap and whose ``group`` has ``least`` characters or more."""

    kind: str
    version: int
    pattern: str
    least: int = 1
    group: int = 0

    @property
    def key(self) -> str:
        return f"{self.kind}:{self.version}"


#: Passwords and tokens given a value, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", 1, r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}", 18),
    Rule("hex", 1, r"[0-9a-f]{16,}", 16),
)
#: Private keys (their first line), signed web tokens, and addresses with a login.
MORE_RULES = (
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("login_address", 1, r"://[A-Za-z0-9._~%-]{1,64}:[A-Za-z0-9._~%!$&*+,;=-]{1,128}@"),
)
RULES = BASE_RULES + MORE_RULES

LEDGER = "blob string, kind string, version int, spans array<struct<start: bigint, end: bigint>>"


def _matches(text: Column, rule: Rule) -> Column:
    """Per match its distance from the one before, its length, and the length that counts for the rule."""
    sizes = lambda parts: F.transform(parts, lambda p: F.char_length(p).cast("long"))
    pattern = F.lit(rule.pattern)
    found = sizes(F.regexp_extract_all(text, pattern, F.lit(0)))
    judged = sizes(F.regexp_extract_all(text, pattern, F.lit(rule.group))) if rule.group else found
    gaps = F.slice(sizes(F.split(text, rule.pattern, -1)), F.lit(1), F.size(found))  # the text between matches
    rows = F.arrays_zip(gaps.alias("gap"), found.alias("length"), judged.alias("judged"))
    return F.when(text.rlike(rule.pattern), rows)


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows of every ``blob`` and each of its ``due`` rules (an array of rule keys), from its ``text``.

    Positions count characters from 0; an end is exclusive.
    """
    pairs = F.filter(
        F.array(*[
            F.when(F.array_contains("due", r.key), F.struct(
                F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), F.lit(r.least).alias("least"),
                _matches(F.col("text"), r).alias("matches"),
            ))
            for r in rules
        ]),
        lambda p: p.isNotNull(),
    )
    rows = blobs.select("blob", F.explode(pairs).alias("p")).select(
        "blob", "p.kind", "p.version", "p.least", F.posexplode_outer("p.matches").alias("nth", "m")
    )
    end = F.sum(F.col("m.gap") + F.col("m.length")).over(Window.partitionBy("blob", "kind", "version").orderBy("nth"))
    span = F.struct((F.col("end") - F.col("m.length")).alias("start"), "end")
    accepted = F.when(F.col("m.judged") >= F.col("least"), span)  # a list leaves nulls out
    return rows.withColumn("end", end).groupBy("blob", "kind", "version").agg(
        F.sort_array(F.collect_list(accepted)).alias("spans")
    )


def find_secrets(texts: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``texts`` with ``secrets``, an array of (start, kind, end) in that order, instead of their ``text``.

    One row per input row: ``texts`` holds a row per path and version, with any
    columns beside ``text``. A null text counts as empty; an empty text, and an
    empty table, have no findings. Repeated rows and paths keep a row each.
    Columns named ``blob`` or ``secrets`` are replaced. At equal starts, spans
    follow the order of ``rules``.

    ``ledger`` is a folder on shared storage that later runs go on from; without
    one the run starts from nothing.
    """
    spark = texts.sparkSession
    keys = [r.key for r in rules]
    if len(set(keys)) < len(keys):
        raise ValueError("two rules of one kind need different versions")
    ledger = ledger or scratch_path(spark, "secret-ledger")
    known = spark.read.schema(LEDGER).parquet(ledger) if path_exists(spark, ledger) else None
    content = F.coalesce("text", F.lit(""))
    places = texts.withColumn("blob", F.sha2(content, 256)).drop("text", "secrets")
    blobs = texts.select(F.sha2(content, 256).alias("blob"), content.alias("text")).dropDuplicates(["blob"])
    every = F.array(*[F.lit(k) for k in keys])
    if known is None:
        due = blobs.withColumn("due", every)
    else:
        done = known.groupBy("blob").agg(F.collect_set(F.concat_ws(":", "kind", "version")).alias("done"))
        left = F.array_except(every, F.coalesce("done", F.array().cast("array<string>")))
        due = blobs.join(done, "blob", "left").select("blob", "text", left.alias("due")).where(F.size("due") > 0)
    scan_blobs(due, rules).write.mode("append").parquet(ledger)

    order = F.create_map(*[x for n, k in enumerate(keys) for x in (F.lit(k), F.lit(n))])
    found = (
        spark.read.schema(LEDGER).parquet(ledger)
        .withColumn("nth", order[F.concat_ws(":", "kind", "version")])
        .where("nth is not null and size(spans) > 0")
        .select("blob", "kind", "nth", F.explode("spans").alias("s"))
        .groupBy("blob")  # a set: two runs at once may have scanned the same pair
        .agg(F.sort_array(F.collect_set(F.struct("s.start", "nth", "kind", "s.end"))).alias("secrets"))
    )
    plain = F.transform("secrets", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    none = F.array().cast("array<struct<start: bigint, kind: string, end: bigint>>")
    # a stored right side lets adaptive execution split the rows of a much-copied text
    found = stored(found.select("blob", plain.alias("secrets")), "secrets-by-blob")
    return places.join(found, "blob", "left").withColumn("secrets", F.coalesce("secrets", none)).drop("blob")


def span_list(secrets: Column) -> Column:
    """Findings as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
