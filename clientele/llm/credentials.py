"""Secrets in texts, and credentials linked from parts, with DataFrame functions only.

Strong patterns are reported wherever they stand: assignments to a secret's name, access key identifiers and long hex
strings.  Two further kinds are weak, since harmless text looks like them: ``key`` (a run of 40 characters as secret
keys have) and ``endpoint`` (a host or URL).  Parts of one credential stand close together, so each part covers a
scope of ``SCOPE`` characters around it, and parts are interval-joined: a weak part is reported only if a complementary
part's scope reaches it.

* A ``key`` needs an access identifier, or an endpoint that itself has one or an assignment in reach.
* An ``endpoint`` needs an access identifier or an assignment.

The nearest complementary parts before and after decide, so one sort of a text's parts replaces comparing all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientele.llm.documents import KEY, keyed, unused

SCOPE = 200
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
SECRET_KEY = r"(?<![A-Za-z0-9+/_.=-])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/_.=-])"
#: No repeated groups here, and one start for each run of characters: very long hosts must not exhaust stack or time.
ENDPOINT = r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?|(?<![A-Za-z0-9.-])[A-Za-z0-9.-]+\.amazonaws\.com\b"
#: In the order in which spans with one start are listed.
KINDS = ["assign", "access", "hex", "key", "endpoint"]


def _parts(text: Column, kind: str, pattern: str) -> Column:
    """(kind, n, gap, size, real) of each match: how long it is and how much text lies between it and the one before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    real = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)) if kind == "assign" else found
    gaps = F.split(text, pattern, -1)
    least = 6 if kind == "assign" else 0
    parts = F.transform(F.sequence(F.lit(1), F.size(found)), lambda n: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), n.alias("n"), F.length(F.element_at(gaps, n)).alias("gap"),
        F.length(F.element_at(found, n)).alias("size"), (F.length(F.element_at(real, n)) >= least).alias("real")))
    return F.when(F.size(found) > 0, parts).otherwise(
        F.expr("cast(array() as array<struct<kind:int,n:int,gap:int,size:int,real:boolean>>)"))


def _in_reach(kinds: Column, scope: int) -> Column:
    """Whether a part of the given kinds lies within ``scope`` characters before or after."""
    rows = Window.partitionBy("row")
    before = rows.orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = rows.orderBy(F.desc("start"), F.desc("end"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    near = (F.col("start") - F.max(F.when(kinds, F.col("end"))).over(before) <= scope) | (
        F.min(F.when(kinds, F.col("start"))).over(after) - F.col("end") <= scope)
    return F.coalesce(near, F.lit(False))


def secret_spans(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row for each document: doc_id, text_key and ``spans``, an array of (start, kind, end) in that order.

    Positions count characters, ends are exclusive; ``kind`` is the place in ``KINDS``.  A null or empty text has no
    spans.  Repeated rows and rows without a doc_id are searched each by itself.  An empty table gives no rows; other
    columns are ignored.
    """
    text = F.col("text")
    patterns = dict(zip(KINDS, (ASSIGN, ACCESS, HEX, SECRET_KEY, ENDPOINT)))
    rows = keyed(documents).select(F.monotonically_increasing_id().alias("row"), *KEY, F.concat(
        *(_parts(F.coalesce(text, F.lit("")), k, p) for k, p in patterns.items())).alias("parts"))
    parts = rows.select("row", *KEY, F.explode_outer("parts").alias("part")).select("row", *KEY, "part.*")
    upto = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "kind").orderBy("n"))
    parts = parts.repartition("row").withColumn("end", upto.cast("int")).withColumn(
        "start", F.col("end") - F.col("size")).where("coalesce(real, true)")
    kind = F.col("kind")
    assign, access, key, endpoint = (kind == KINDS.index(k) for k in ("assign", "access", "key", "endpoint"))
    parts = parts.withColumn("by_access", _in_reach(access, scope)).withColumn(
        "linked", endpoint & (F.col("by_access") | _in_reach(assign, scope)))
    parts = parts.withColumn("linked", F.when(key, F.col("by_access") | _in_reach(F.col("linked"), scope)).when(
        endpoint, F.col("linked")).otherwise(kind.isNotNull()))
    span = F.when(F.col("linked"), F.struct("start", "kind", "end"))
    return parts.groupBy("row", *KEY).agg(F.array_sort(F.collect_list(span)).alias("spans")).drop("row")


def span_text(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(documents: DataFrame, mark: str = "[SECRET]", scope: int = SCOPE) -> DataFrame:
    """The documents with each stretch of secrets in ``text`` replaced by a mark; all else stays as it is.

    A null text stays null, and any other columns stay, whatever their names.
    """
    doc_id, text_key, found = unused(documents, "id", "key", "spans")
    spans = secret_spans(documents, scope).where(F.size("spans") > 0).dropDuplicates(KEY)
    spans = spans.select(F.col("doc_id").alias(doc_id), F.col("text_key").alias(text_key), F.col("spans").alias(found))
    rows = documents.join(spans, F.col("doc_id").cast("long").eqNullSafe(F.col(doc_id))
                          & (F.xxhash64("text") == F.col(text_key)), "left")

    def reached(n: Column) -> Column:
        return F.when(n > 0, F.array_max(F.transform(F.slice(found, 1, n), lambda s: s["end"]))).otherwise(0)

    pieces = F.transform(found, lambda s, n: F.when(s["start"] >= reached(n), F.concat(
        F.substring("text", reached(n) + 1, s["start"] - reached(n)), F.lit(mark))).otherwise(""))
    rest = F.substring("text", reached(F.size(found)) + 1, F.length("text"))
    text = F.when(F.col(found).isNull(), F.col("text")).otherwise(F.concat(F.array_join(pieces, ""), rest))
    return rows.select(*(text.alias(c) if c == "text" else documents[c] for c in documents.columns))
