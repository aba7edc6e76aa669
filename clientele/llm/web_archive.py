"""Web archive records, and a fixity audit that compares two replicas of an archive by Merkle trees.

Each record is hashed; the hashes of all records that start in one stretch of a file are hashed in the order of their
offsets, and stretches again in stretches ``FANOUT`` times as long, up to the file.  Files are hashed in ``GROUPS``
groups.  Replicas with equal hashes are equal below.  The audit starts at the groups and reads only the children of
nodes that differ, so an intact archive costs one comparison and a damaged record one path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm.scratch import Scratch

#: Bytes of a file in one node of the lowest level above the records.
STRETCH = 1 << 16
FANOUT = 16
GROUPS = 256
RECORDS_IN_FILE = 1000


def archive(pages: DataFrame) -> DataFrame:
    """Pages (page_id, url, html) as response records of a WARC 1.1 archive: file, offset, page_id, record (bytes).

    A file takes about ``RECORDS_IN_FILE`` records in the order of their ids.  Null urls and bodies become empty ones,
    repeated rows records of their own.  Rows without a page_id are archived under an empty one.
    """
    number = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    body = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"),
                    F.coalesce("html", F.lit("")))
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), number,
                    F.lit(">\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                    F.lit("\r\nWARC-Payload-Digest: sha256:"), F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256),
                    F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "),
                    F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    files = max(1, -(-pages.count() // RECORDS_IN_FILE))
    rows = pages.select(F.format_string("pages-%08d.warc", F.pmod(F.xxhash64(number), F.lit(files))).alias("file"),
                        F.col("page_id").cast("long").alias("page_id"),
                        F.concat(head, body, F.lit("\r\n\r\n")).cast("binary").alias("record"))
    before = F.expr("sum(octet_length(record)) over (partition by file order by page_id, record "
                    "rows between unbounded preceding and 1 preceding)")
    return rows.select("file", F.coalesce(before, F.lit(0)).cast("long").alias("offset"), "page_id", "record")


def _together(order: str) -> Column:
    """The hash of all hashes of a group, in order."""
    parts = F.array_sort(F.collect_list(F.struct(order, "hash")))
    return F.sha2(F.array_join(F.transform(parts, lambda p: F.concat_ws(
        ":", p[order].cast("string"), p["hash"])), "\n").cast("binary"), 256).alias("hash")


def fixity_tree(records: DataFrame, name: str, scratch: Scratch) -> list[DataFrame]:
    """The levels of a replica's tree, records first: file, node, hash; the last two levels hold files and groups.

    ``records`` has file, offset and record; a null record is an empty one, a null file or offset names no place and is
    left out.
    """
    places = records.where("file is not null and offset is not null")
    level = scratch.keep(f"{name}-records", places.select("file", F.col("offset").alias("node"), F.sha2(
        F.coalesce("record", F.lit("").cast("binary")), 256).alias("hash")))
    levels, reach = [level], level.agg(F.max("node")).first()[0] or 0
    width = STRETCH
    while True:
        node = F.floor(F.col("node") / width).cast("long")
        level = scratch.keep(f"{name}-{len(levels)}", level.withColumn("parent", node).groupBy("file", "parent").agg(
            _together("node")).withColumnRenamed("parent", "node"))
        levels.append(level)
        reach, width = reach // width, FANOUT
        if not reach:
            break
    group = F.pmod(F.xxhash64("file"), F.lit(GROUPS)).alias("node")
    groups = scratch.keep(f"{name}-groups", level.groupBy(group).agg(_together("file")).select(
        F.lit("").alias("file"), F.col("node").cast("long"), "hash"))
    return [*levels, groups]


def audit(replica: DataFrame, other: DataFrame) -> DataFrame:
    """Where two replicas of an archive differ: file, offset, damage.

    ``damage`` is ``changed`` if both have a record there, else ``missing`` or ``added``, seen from ``replica``.
    Records that share a file and an offset are compared as a pair only if they are single; repeated ones count as
    changed unless both replicas repeat them alike.  Equal replicas and empty ones give no rows.
    """
    scratch = Scratch(replica.sparkSession, "fixity")
    trees = [fixity_tree(rows, name, scratch) for rows, name in ((replica, "a"), (other, "b"))]
    depth = max(map(len, trees))
    for tree in trees:  # the shorter replica's files get nodes above them, as the longer one's have
        while len(tree) < depth:
            top = scratch.keep(f"top-{len(tree)}-{id(tree)}", tree[-2].groupBy("file", F.lit(0).cast(
                "long").alias("parent")).agg(_together("node")).withColumnRenamed("parent", "node"))
            group = F.pmod(F.xxhash64("file"), F.lit(GROUPS)).cast("long").alias("node")
            tree[-1:] = [top, top.groupBy(group).agg(_together("file")).select(F.lit("").alias("file"), "node", "hash")]
    open_nodes = None
    for level in range(depth - 1, -1, -1):
        sides = []
        for tree in trees:
            rows = tree[level].groupBy("file", "node").agg(F.array_join(F.array_sort(F.collect_list("hash")), ",")
                                                           .alias("hash")) if level == 0 else tree[level]
            if open_nodes is not None:
                if level == depth - 2:
                    parent = [F.lit("").alias("file"), F.pmod(F.xxhash64("file"), F.lit(GROUPS)).cast("long")]
                else:
                    parent = ["file", F.floor(F.col("node") / (STRETCH if level == 0 else FANOUT)).cast("long")]
                rows = rows.withColumn("above", F.struct(*parent)).join(
                    open_nodes.select(F.struct("file", "node").alias("above")), "above", "leftsemi").drop("above")
            sides.append(rows)
        a, b = sides[0], sides[1].withColumnRenamed("hash", "other")
        differ = a.join(b, ["file", "node"], "full").where("not hash <=> other")
        open_nodes = scratch.keep(f"differ-{level}", differ)
    damage = F.when(F.col("hash").isNull(), "missing").when(F.col("other").isNull(), "added").otherwise("changed")
    return open_nodes.select("file", F.col("node").alias("offset"), damage.alias("damage"))
