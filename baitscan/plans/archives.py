"""Jobs over exported mail files: single-message .eml files and mbox archives.

Both tables have the file-listing shape of Spark's ``binaryFile`` source
(path, modified_at, length, content), so the same jobs run over a folder of
files read with ``spark.read.format("binaryFile")``.

An mbox archive is cut before every line that starts with 'From ' (at the file
start or after a line feed); blank pieces are dropped and the rest are numbered
from 0 in file order.  The cut runs on the JVM over the bytes decoded as
ISO-8859-1, which maps every byte to one character and back, so each piece is
re-encoded to its exact original bytes before it is parsed.  Pieces are then
spread over tasks by (path, msg_index), so one very large archive does not
leave all its parsing to a single task.

Archives too large for one row are stored as consecutive byte blocks.  Those are
joined and cut in stretches of at most STRETCH_BYTES, and only the text at the
stretches' ends is brought together to find the messages that cross them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from baitscan.operators.dedupe import parsed_if_new
from baitscan.operators.scan import scan_messages, with_body_and_links
from baitscan.session import job_folder, stored
from baitscan.sources.mime import parse_mail, spread_for_parsing

MESSAGE_COLUMNS = (
    "sender", "reply_to", "return_path", "subject", "date", "body_text", "links", "attachments",
)
SCORED_COLUMNS = ("sender", "subject", "links", "total_score", "risk_level", "factors")

STRETCH_BYTES = 1 << 23
MBOX_CUT = r"\n(?=From )"
BLANK_PIECE = r"\A[\t\n\x0b\x0c\r\x1c-\x1f ]*\z"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checked(df: DataFrame) -> DataFrame:
    """Fail the job if a parsed message lacks a sender or body (both must be non-null)."""
    ok = F.assert_true(F.col("sender").isNotNull() & F.col("body_text").isNotNull(), "message without sender or body")
    # assert_true yields null or raises; filtering on it keeps every row and the check.
    return df.filter(ok.isNull())


def parse_files(files: DataFrame, key_cols=("path",), headerless_text: bool = False) -> DataFrame:
    """Parsed message per file row: key columns plus the message columns."""
    parsed = parse_mail(files.select(*key_cols, "content"), "content", headerless_text=headerless_text)
    parsed = with_body_and_links(parsed)
    return checked(parsed).select(*key_cols, *MESSAGE_COLUMNS)


def mbox_pieces(archives: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per message piece: path, msg_index and the piece's bytes as ``content``."""
    text = F.decode(F.col("content"), "ISO-8859-1")
    pieces = F.filter(F.split(text, MBOX_CUT, -1), lambda p: ~p.rlike(BLANK_PIECE))
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = archives.select("path", explode(pieces).alias("msg_index", "piece"))
    return exploded.select(
        "path", F.col("msg_index").cast("int"), F.encode(F.col("piece"), "ISO-8859-1").alias("content")
    )


def mbox_messages(archives: DataFrame, keep_empty: bool = False, headerless_text: bool = False) -> DataFrame:
    pieces = mbox_pieces(archives, keep_empty).repartition("path", "msg_index")
    return parse_files(pieces, ("path", "msg_index"), headerless_text)


def _joined_text(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The ``text`` of each group's rows joined in the order of ``order``."""
    parts = F.array_sort(F.collect_list(F.struct(order, "text")))
    return rows.groupBy(*keys).agg(F.array_join(F.transform(parts, lambda part: part["text"]), "").alias("text"))


def block_pieces(blocks: DataFrame, stretch: int | None = None) -> DataFrame:
    """The message pieces (path, msg_index, content) of archives stored as blocks (path, block_id, content).

    Each stretch of ``stretch`` block ids, by default as many as the largest block
    allows, is joined and cut on its own.  What lies between two cuts of a stretch
    is a whole piece.  The text before its first cut and after its last one may go
    on in the neighbouring stretches, so these ends are joined with the ends they
    touch and cut again, which also finds separators that the stretches' borders
    divide.  Pieces are numbered in file order from the sums of each stretch.
    """
    if stretch is None:
        largest = blocks.agg(F.max(F.octet_length("content"))).first()[0] or 1
        stretch = max(1, STRETCH_BYTES // max(1, largest))
    text = blocks.select(
        "path", "block_id", F.floor(F.col("block_id") / F.lit(stretch)).alias("stretch"),
        F.decode("content", "ISO-8859-1").alias("text"),
    )
    cut = _joined_text(text, ["path", "stretch"], "block_id").withColumn("parts", F.split("text", MBOX_CUT, -1))
    cut = stored(cut.select("path", "stretch", "parts"), "mbox_stretches")
    last = F.size("parts") - 1
    filled = lambda parts: F.filter(parts, lambda part: ~part.rlike(BLANK_PIECE)).alias("pieces")
    whole = cut.select("path", "stretch", F.lit(1).alias("place"), filled(F.slice("parts", F.lit(2), F.greatest(last - 1, F.lit(0)))))

    # One small row per stretch tells which run of touching ends its first end belongs to.
    before = lambda order: Window.partitionBy("path").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    runs = cut.select("path", "stretch", (last > 0).cast("int").alias("is_cut"))
    runs = runs.select("path", "stretch", F.coalesce(F.sum("is_cut").over(before(["stretch"])), F.lit(0)).alias("run"))
    first_end = F.struct(F.lit(0).alias("later"), F.element_at("parts", 1).alias("text"))
    last_end = F.struct(F.lit(1).alias("later"), F.element_at("parts", -1).alias("text"))
    ends = cut.select("path", "stretch", F.explode(
        F.when(last > 0, F.array(first_end, last_end)).otherwise(F.array(first_end))).alias("end"))
    ends = ends.join(runs, ["path", "stretch"]).select(
        "path", (F.col("run") + F.col("end.later")).alias("run"), "stretch", F.col("end.text").alias("text"))
    # A run of ends starts after the whole pieces of its first stretch; only an archive's first run starts before.
    firsts = ends.groupBy("path", "run").agg(F.min("stretch").alias("stretch"))
    crossing = _joined_text(ends, ["path", "run"], "stretch").join(firsts, ["path", "run"]).select(
        "path", "stretch", F.when(F.col("run") > 0, 2).otherwise(0).alias("place"), filled(F.split("text", MBOX_CUT, -1)))

    listed = stored(whole.unionByName(crossing), "mbox_pieces")
    sizes = listed.select("path", "stretch", "place", F.size("pieces").alias("n"))
    starts = sizes.select("path", "stretch", "place", F.coalesce(F.sum("n").over(before(["stretch", "place"])), F.lit(0)).alias("start"))
    numbered = listed.join(starts, ["path", "stretch", "place"]).select("path", "start", F.posexplode("pieces").alias("i", "piece"))
    return numbered.select("path", (F.col("start") + F.col("i")).cast("int").alias("msg_index"), F.encode("piece", "ISO-8859-1").alias("content"))


# --- .eml --------------------------------------------------------------------------------


def eml_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_files(spread_for_parsing(_table(spark, data_dir, "eml_files").select("path", "content")))


def scan_eml_archive(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Parse and score every exported .eml file; write one scored row per path."""
    out = output_path or job_folder(spark, "scan_eml_archive")
    scored = scan_messages(eml_messages(spark, data_dir))
    scored.select("path", "sender", "subject", "date", "links", "attachments", "total_score", "risk_level", "factors") \
        .sortWithinPartitions("path").write.parquet(out)
    return spark.read.parquet(out)


def ingest_eml_messages(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Parse exported files that the messages table does not hold yet, and add them, keyed by path.

    The table itself tells which files were ingested, so a run after a stop, or
    after the export grew in any way, adds the new files only.
    """
    table_path = table_path or f"{job_folder(spark, 'ingest_eml_messages')}/table"
    files = _table(spark, data_dir, "eml_files").select("path", "content")
    parsed_if_new(files, "path", table_path, lambda new: parse_files(spread_for_parsing(new))).write.mode("append").parquet(table_path)
    return spark.read.parquet(table_path)


# --- mbox --------------------------------------------------------------------------------


def ingest_mbox_messages(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Split every archive, parse each piece, and write the messages table keyed by (path, msg_index)."""
    out = output_path or job_folder(spark, "ingest_mbox_messages")
    msgs = mbox_messages(_table(spark, data_dir, "mbox_archives").select("path", "content"))
    msgs.sortWithinPartitions("path", "msg_index").write.parquet(out)
    return spark.read.parquet(out)


def scan_mbox_archive(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Split, parse and score every archive message; write one scored row per (path, msg_index)."""
    out = output_path or job_folder(spark, "scan_mbox_archive")
    msgs = mbox_messages(_table(spark, data_dir, "mbox_archives").select("path", "content"))
    scan_messages(msgs).select("path", "msg_index", *SCORED_COLUMNS).sortWithinPartitions(
        "path", "msg_index"
    ).write.parquet(out)
    return spark.read.parquet(out)


def ingest_large_mbox_messages(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Parse every message of archives stored as blocks; write the table keyed by (path, msg_index), in file order."""
    out = output_path or job_folder(spark, "ingest_large_mbox_messages")
    pieces = block_pieces(_table(spark, data_dir, "mbox_blocks")).repartition("path", "msg_index")
    parse_files(pieces, ("path", "msg_index")).sortWithinPartitions("path", "msg_index").write.parquet(out)
    return spark.read.parquet(out)


def scan_large_mbox_archives(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Score the messages of archives stored as blocks; write one row per distinct message of an archive.

    Messages are known by the hash of their bytes, which copies share.
    """
    out = output_path or job_folder(spark, "scan_large_mbox_archives")
    pieces = block_pieces(_table(spark, data_dir, "mbox_blocks"))
    keyed = pieces.withColumn("piece_hash", F.sha2("content", 256))
    scored = scan_messages(parse_files(keyed, ("path", "piece_hash")))
    # Copies have the same bytes and so the same scores.
    distinct = scored.groupBy("path", "piece_hash").agg(
        F.count(F.lit(1)).alias("n_copies"), F.first(F.struct(*SCORED_COLUMNS)).alias("message"))
    distinct.select("path", "piece_hash", "n_copies", "message.*").write.parquet(out)
    return spark.read.parquet(out)


def mbox_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive: message pieces and pieces without a sender; archives with none count 0."""
    msgs = mbox_messages(_table(spark, data_dir, "mbox_archives").select("path", "content"), keep_empty=True)
    real = F.col("msg_index").isNotNull()
    return msgs.groupBy("path").agg(
        F.count_if(real).alias("n_messages"),
        F.count_if(real & (F.col("sender") == "")).alias("n_empty_sender"),
    )
