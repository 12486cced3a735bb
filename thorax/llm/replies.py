"""Conversations from messages that quote each other."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thorax.functions.ranking import global_position, id_buckets
from thorax.session import ship_package, stored

# Lines that announce a quotation, such as "On Monday Ann wrote:".
ATTRIBUTION = re.compile(r".{0,200}\b(wrote|writes|schrieb|a écrit|escribió)\s*:", re.IGNORECASE)
MARKS = re.compile(r"(?:[ \t]*>)*")

PARSED_SCHEMA = ("message_id bigint, node binary, text string, n_quoted int, own binary, answer binary, "
                 "quoted_own binary, quoted_answer binary, said array<binary>, "
                 "quoted array<struct<passage: binary, ways: array<array<binary>>>>")
PARSED_ARROW = pa.schema([
    ("message_id", pa.int64()), ("node", pa.binary()), ("text", pa.string()), ("n_quoted", pa.int32()),
    ("own", pa.binary()), ("answer", pa.binary()), ("quoted_own", pa.binary()), ("quoted_answer", pa.binary()),
    ("said", pa.list_(pa.binary())),
    ("quoted", pa.list_(pa.struct([("passage", pa.binary()), ("ways", pa.list_(pa.list_(pa.binary())))])))])


def folded_hash(lines: list[str]) -> bytes | None:
    """Hash of lines, whatever their case and white space; null if they hold no word."""
    words = " ".join(lines).lower().split()
    return xxhash.xxh128_digest(" ".join(words).encode("utf-8", "replace")) if words else None


def quote_levels(text: str) -> list[tuple[int, str | None]]:
    """Lines of a text without their ``>`` marks, each with the number of marks.

    A line that announces a quotation is None where a deeper quotation follows it,
    directly or after empty lines.
    """
    lines, following = [], 0
    for line in reversed(re.split("\r?\n", text)):
        marks = MARKS.match(line).group()
        level, bare = marks.count(">"), line[len(marks):]
        if marks and bare[:1] in (" ", "\t"):
            bare = bare[1:]
        if following > level and bare.rstrip().endswith(":") and ATTRIBUTION.fullmatch(bare.rstrip()):
            lines.append((level, None))
            continue
        if bare.strip():
            following = level
        lines.append((level, bare))
    return lines[::-1]


def passages_at(lines: list[tuple[int, str | None]], level: int) -> list[list[str]]:
    """Passages of a quote level: its lines up to an empty one or one of another level."""
    passages: list[list[str]] = [[]]
    for own, line in lines:
        if own == level and line and line.strip():
            passages[-1].append(line)
        elif passages[-1]:
            passages.append([])
    return [p for p in passages if p]


def parse_message(message_id: int | None, text: str | None) -> dict:
    """What a message says and what it quotes, as hashes.

    ``said`` are its own paragraphs and lines. Each of the passages ``quoted`` can
    be held by another message in two ways: as one paragraph, or line by line.
    """
    lines = quote_levels(text or "")
    at = lambda level: [line for own, line in lines if own == level and line is not None]
    hashes = [folded_hash(at(level)) for level in range(3)]
    # Both levels of an answer; of a message that quotes nothing, its text alone.
    both = lambda upper, lower: upper and upper + (lower or b"")
    quoted = {}
    for passage in passages_at(lines, 1):
        ways = [[folded_hash(passage)], sorted({folded_hash([line]) for line in passage})]
        quoted[xxhash.xxh128_digest(b"".join(ways[0] + ways[1]))] = ways[:1] if ways[0] == ways[1] else ways
    own = passages_at(lines, 0)
    return {"message_id": message_id, "node": xxhash.xxh128_digest(f"{message_id}:{text}".encode("utf-8", "replace")),
            "text": "\n".join(at(0)), "n_quoted": sum(level > 0 and line is not None for level, line in lines),
            "own": hashes[0], "answer": both(hashes[0], hashes[1]),
            "quoted_own": hashes[1], "quoted_answer": both(hashes[1], hashes[2]),
            "said": list({folded_hash(p) for p in own} | {folded_hash([line]) for p in own for line in p}),
            "quoted": [{"passage": p, "ways": ways} for p, ways in quoted.items()]}


def parse_messages(messages: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """:func:`parse_message` for every row."""
    ship_package(messages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                yield pa.RecordBatch.from_pylist(
                    [parse_message(i, t) for i, t in zip(part.column(0).to_pylist(), part.column(1).to_pylist())],
                    PARSED_ARROW)

    return messages.select(F.col(id_col).cast("bigint"), F.col(text_col)).mapInArrow(run, PARSED_SCHEMA)


def holders(passages: DataFrame, said: DataFrame) -> DataFrame:
    """Messages that hold each passage, as ``passage, part_id, part``.

    ``passages`` has the columns ``passage`` and ``ways``, ``said`` one row per
    message and hash (``part_id, part, key``). The messages with the rarest hash of
    a way are looked up and their other hashes compared, so a common line in a
    longer passage costs nothing.
    """
    keys = stored(passages.select("passage", F.posexplode("ways").alias("way", "keys"))
                  .select("passage", "way", F.size("keys").alias("n"), F.explode("keys").alias("key")))
    said = stored(said.join(keys.select("key").distinct(), "key", "left_semi"))
    rarest = (keys.join(said.groupBy("key").count(), "key").groupBy("passage", "way", "n")
              .agg(F.count("*").alias("known"), F.min(F.struct("count", "key"))["key"].alias("key"))
              .where("known = n").drop("known"))
    tried = rarest.join(said, "key").drop("key")
    several = (tried.where("n > 1").join(keys.drop("n"), ["passage", "way"]).join(said, ["part_id", "part", "key"])
               .groupBy("passage", "way", "n", "part_id", "part").count().where("count = n"))
    columns = ["passage", "part_id", "part"]
    return tried.where("n = 1").select(*columns).union(several.select(*columns)).distinct()


def partly_quoted(parsed: DataFrame, replies: DataFrame) -> DataFrame:
    """The earlier message that each of ``replies`` quotes in part, as ``node, part_id, part``.

    Of the passages that earlier messages hold, the one that the fewest messages hold
    decides: of its holders, the one with most of the other passages counts, and of
    equally good ones the last sent before the reply. Replies with the same
    passages are looked up together.
    """
    said = parsed.where("message_id IS NOT NULL").select(
        F.col("message_id").alias("part_id"), F.col("node").alias("part"), F.explode("said").alias("key"))
    quoted = stored(replies.select("node", "message_id", F.explode("quoted").alias("q")).select("node", "message_id", "q.*"))
    held = stored(holders(quoted.select("passage", "ways").dropDuplicates(["passage"]), said))
    known = held.groupBy("passage").agg(F.count("*").alias("n"), F.min("part_id").alias("first"))
    sent = F.coalesce("message_id", F.lit((1 << 63) - 1))
    asked = stored(quoted.drop("ways").join(known, "passage").where(F.col("first") < sent)
                   .groupBy("node", sent.alias("sent")).agg(F.array_sort(F.collect_set(F.struct("n", "passage"))).alias("passages"))
                   .withColumn("quotation", F.md5(F.array_join(F.transform("passages.passage", F.hex), "").cast("binary"))))
    wanted = stored(asked.dropDuplicates(["quotation"]).select(
        "quotation", F.col("passages")[0]["n"].alias("fewest"), F.explode("passages").alias("p"))
        .select("quotation", "p.passage", (F.col("p.n") == F.col("fewest")).alias("rare")))
    tried = wanted.where("rare").join(held, "passage").select("quotation", "part_id", "part").distinct()
    scored = (tried.join(wanted.drop("rare"), "quotation").join(held, ["passage", "part_id", "part"])
              .groupBy("quotation", "part_id", "part").count()
              .select("quotation", F.col("part_id").alias("sent"), F.struct("count", "part_id", "part").alias("best")))
    # The best message before each reply: a running maximum per quotation, cut into
    # ranges of ids so that one that thousands of replies repeat is no single task.
    both = stored(scored.withColumn("node", F.lit(None).cast("binary"))
                  .unionByName(asked.select("quotation", "sent", "node"), allowMissingColumns=True))
    both = both.withColumn("range", id_buckets(both, "sent"))
    before = lambda *group: Window.partitionBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    earlier = both.groupBy("quotation", "range").agg(F.max("best").alias("best")).select(
        "quotation", "range", F.max("best").over(before("quotation").orderBy("range")).alias("carried"))
    # Of a reply and a message of the same id the reply comes first, as it can't quote itself.
    within = before("quotation", "range").orderBy("sent", F.col("node").isNull())
    return (both.withColumn("near", F.max("best").over(within)).where("node IS NOT NULL")
            .join(earlier, ["quotation", "range"]).select("node", F.greatest("near", "carried").alias("best"))
            .where("best IS NOT NULL").select("node", "best.part_id", "best.part"))


def link_replies(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Build reply-ordered conversations from messages that quote others.

    Ids are integers in the order in which messages were sent. Returns one row
    per row: ``message_id``, ``thread_id`` (id of the first message),
    ``parent_id`` (null if it answers none), ``depth`` (replies above it),
    ``position`` in the thread by depth and id, ``n_quoted`` lines and ``text``
    without quotations and the lines that announce them.

    A message answers the one that wrote its quotation. Its first two quote
    levels are looked up together, as the text and first quote level of another
    message; where that finds nothing, the first level is looked up alone. A
    message that quotes only parts of others, or several at once, answers the one
    that holds the most distinctive of its quoted passages, see
    :func:`partly_quoted`. Of equal texts the first sent counts, and only earlier
    messages can be answered.

    Null and empty texts and quotations of unknown origin start threads of their
    own. Rows that repeat an id and its text are one message and get equal results;
    another text under the same id is a message of its own. Messages without an id
    count as sent last and can't be answered. Other columns are ignored.
    """
    rows = stored(parse_messages(messages, id_col, text_col))
    parsed = stored(rows.drop("text", "n_quoted").dropDuplicates(["node"]))
    links = parsed.select("node", "message_id", "quoted_answer", "quoted_own")
    for key in ("answer", "own"):
        first = parsed.where(F.col(key).isNotNull() & F.col("message_id").isNotNull()).groupBy(
            F.col(key).alias(f"quoted_{key}")).agg(F.min(F.struct("message_id", "node")).alias(key))
        links = links.join(first, f"quoted_{key}", "left")
    earlier = lambda c: F.when(F.col("message_id").isNull() | (F.col(c)["message_id"] < F.col("message_id")), F.col(c))
    whole = stored(links.select("node", F.coalesce(earlier("answer"), earlier("own")).alias("whole")))
    unknown = parsed.where(F.size("quoted") > 0).join(whole.where("whole IS NULL"), "node", "left_semi")
    parents = whole.join(partly_quoted(parsed, unknown), "node", "left").select(
        "node", F.coalesce("whole.message_id", "part_id").alias("parent_id"), F.coalesce("whole.node", "part").alias("up"))
    partitions = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tree = stored(parsed.select("node", "message_id").join(parents, "node")
                  .withColumn("depth", F.col("up").isNotNull().cast("int"))
                  .withColumn("thread_id", F.when(F.col("up").isNull(), F.col("message_id")).otherwise(F.col("parent_id")))
                  .withColumn("thread", F.coalesce("up", "node")))
    # Each round doubles the number of replies that a message has looked up; those
    # that have reached the first message are not joined again.
    while tree.where("up IS NOT NULL").limit(1).count():
        above = tree.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"),
                            F.col("thread_id").alias("root_id"), F.col("thread").alias("root"))
        climbed = tree.where("up IS NOT NULL").join(above, "up").select(
            "node", "message_id", "parent_id", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"),
            F.col("root_id").alias("thread_id"), F.col("root").alias("thread"))
        tree = stored(tree.where("up IS NULL").unionByName(climbed).coalesce(partitions))
    order = [F.col(c) for c in ("thread_id", "thread", "depth", "message_id", "node")]
    ordered = global_position(tree.drop("up"), order, out="at")
    starts = ordered.where("node = thread").select("thread", F.col("at").alias("first"))
    return (ordered.join(starts, "thread").drop("message_id").join(rows.select("node", "message_id", "text", "n_quoted"), "node")
            .select("message_id", "thread_id", "parent_id", "depth", (F.col("at") - F.col("first")).alias("position"),
                    "n_quoted", "text"))
