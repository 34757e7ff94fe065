"""Repeated lines across documents, also when they differ in a few characters.

Lines are compared in a normal form: lower case, with everything but letters and
digits as a single space. A line's SimHash consists of blocks. Each word, taken with
the one after it, votes in one block only, which the word's hash names. An edit
then changes few blocks and leaves the others as they were, so lines that have a block
with the same votes are candidates; those whose fingerprints are close are compared by edit
similarity. Short lines have too few words for that, and have keys instead that no
allowed edits can change all at once. One occurrence of each connected group is kept.
All of it is DataFrame operations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailhouse.llm.links import similar_groups
from retailhouse.llm.scratch import written
from retailhouse.llm.simhash import near_bits

SIMILARITY = 0.9
#: Blocks of a line's fingerprint; twice as many from LONG_LINE words on, which may have more edits.
BLOCKS = 8
LONG_LINE = 48
#: Similar lines differ in at most so many of the 64 bits that sum up their blocks; unrelated ones in about 28.
RADIUS = 20
#: Lines from this length on are compared in pieces, as an edit distance costs the square of the length.
PIECEWISE = 128
#: Characters of the pieces that are looked up to tell lines apart, and of those that hold an alignment in place.
PIECE, ANCHOR = 5, 16
#: Lines below this length are found whatever the edits.
SHORT = 40
#: Lines whose words have more characters than this on average, as in scripts without spaces, are read by characters.
LONG_WORD = 12
#: Lines that share a key are apart if the logarithms of their lengths differ by this much.
LENGTH_STEP = 0.4


def normal_line(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def block_bits(votes: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, bits, votes): the SimHash of each block, with 64 / ``blocks`` bits, from rows with one vote's ``hash`` each.

    votes names the votes themselves: it is equal for blocks with the same ones.
    Bit k is set if more than half of the votes have it. Two longs count the votes of all bits:
    four bits each in 15-bit counters where lines are short, else two bits in 31-bit counters.
    """
    few = F.col("blocks") == BLOCKS
    ones = F.when(few, F.lit(1 | 1 << 15 | 1 << 30 | 1 << 45)).otherwise(F.lit(1 | 1 << 31))
    sums = (F.sum(F.shiftrightunsigned("hash", i).bitwiseAND(ones)).alias(f"c{i}") for i in range(2))
    counts = votes.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.bit_xor("hash").alias("all"), *sums)

    def bit(i: int, lane: int, width: int) -> Column:
        count = F.shiftrightunsigned(f"c{i}", lane * width).bitwiseAND(F.lit((1 << width) - 1))
        return F.when(2 * count > F.col("n"), F.lit(1 << 2 * lane + i)).otherwise(F.lit(0))

    def bits(lanes: int, width: int) -> Column:
        return reduce(Column.bitwiseOR, [bit(i, lane, width) for lane in range(lanes) for i in range(2)])

    return counts.select(*keys, F.when(few, bits(4, 15)).otherwise(bits(2, 31)).cast("long").alias("bits"), F.xxhash64("all", "n").alias("votes"))


def block_members(contents: DataFrame) -> DataFrame:
    """(bucket, node, bits) of the SimHash blocks of lines (k1, k2, line), for those that several lines share.

    ``contents`` comes grouped by (k1, k2), so the votes of a line's words are counted where the line is.
    """
    # characters stand for words in scripts that are written without spaces
    words = F.split("line", " ")
    words = F.when(F.length("line") > LONG_WORD * F.size(words), F.split("line", "")).otherwise(words)
    line = contents.select("k1", "k2", F.log(F.length("line")).alias("length"), words.alias("words")).where("size(words) > 1")
    count = F.size("words")
    levels = F.array_distinct(F.array(*(F.when(n >= LONG_LINE, 2 * BLOCKS).otherwise(BLOCKS) for n in (count, count * 1.1 + 1))))
    pairs = F.arrays_zip(F.slice("words", F.lit(1), count - 1).alias("word"), F.slice("words", F.lit(2), count - 1).alias("following"))
    own = ["k1", "k2", "length", "blocks"]
    line = line.select("k1", "k2", "length", F.explode(levels).alias("blocks"), pairs.alias("pairs")).select(*own, F.inline("pairs").alias("word", "following"))
    word, following = F.col("word"), F.col("following")
    votes = line.select(*own, F.pmod(F.xxhash64(word), F.col("blocks")).cast("int").alias("block"), F.xxhash64(word, following).alias("hash"))
    width = (64 / F.col("blocks")).cast("int")
    part = F.call_function("shiftleft", F.col("bits"), width * F.col("block"))
    lines = block_bits(votes, [*own, "block"]).groupBy(*own).agg(F.bit_or(part).alias("all_bits"), F.collect_list(F.struct("block", "votes")).alias("parts"))
    keyed = lines.select(F.col("k1").alias("node"), F.col("all_bits").alias("bits"), "length", "blocks", F.explode("parts").alias("part"))
    cell = F.floor(F.col("length") / LENGTH_STEP + F.pmod("part.votes", F.lit(97)) / 97)
    keyed = keyed.select(F.xxhash64("part.block", "part.votes", "blocks", cell).alias("bucket"), "node", "bits")
    return keyed.withColumn("held", F.count(F.lit(1)).over(Window.partitionBy("bucket"))).where("held > 1").drop("held")


def segment_keys(line: Column, similarity: float) -> Column:
    """Keys of short lines: two that are similar have one in common at least.

    A line is cut into one segment more than it can have edits, so one of them stands
    unchanged in any similar line, moved by no more characters than there are edits. The
    longer line of a pair has the keys of all segments that a shorter one may have there.
    """
    length, share = F.length(line), (1 - similarity) / similarity
    edits = F.floor((1 - similarity) * length + 1e-9).cast("int")

    def of_length(n: Column) -> Column:
        segments = F.floor(share * n + 1e-9).cast("int") + 1

        def at(i: Column) -> Column:
            first, end = F.floor(i * n / segments).cast("int"), F.floor((i + 1) * n / segments).cast("int")
            starts = F.sequence(F.greatest(first - edits, F.lit(0)), F.greatest(F.least(first + edits, length - end + first), F.lit(0)))
            return F.transform(starts, lambda start: F.xxhash64(n, i, F.substring(line, start + 1, end - first)))

        return F.flatten(F.transform(F.sequence(F.lit(0), segments - 1), at))

    keys = F.flatten(F.transform(F.sequence(length - edits, F.least(length, F.lit(SHORT - 1))), of_length))
    return F.when(length - edits < SHORT, F.array_distinct(keys)).otherwise(F.array().cast("array<bigint>"))


def missing_pieces(x: Column, y: Column) -> Column:
    """Pieces of x that stand nowhere in y; each takes an edit of its own, so there are at least as many edits."""
    return F.size(F.filter(F.regexp_extract_all(x, F.lit(f".{{{PIECE}}}"), F.lit(0)), lambda piece: ~F.contains(y, piece)))


def edits_between_anchors(x: Column, y: Column) -> Column:
    """Edits that turn x into y if pieces that both hold, in the same order, stay as they are: never too few."""
    pieces = F.regexp_extract_all(x, F.lit(f".{{{ANCHOR}}}"), F.lit(0))
    places = F.transform(pieces, lambda piece, i: F.struct((i * ANCHOR).alias("x"), (F.call_function("locate", piece, y) - 1).alias("y")))

    def gap(done: Column, x_end: Column, y_end: Column) -> Column:
        return done.edits + F.levenshtein(F.substring(x, done.x + 1, x_end - done.x), F.substring(y, done.y + 1, y_end - done.y))

    def advance(done: Column, at: Column) -> Column:
        in_order = (at.y >= done.y) & (at.y - done.y <= at.x - done.x + 4 * ANCHOR)
        after = F.struct((at.x + ANCHOR).alias("x"), (at.y + ANCHOR).alias("y"), gap(done, at.x, at.y).alias("edits"))
        return F.when(in_order, after).otherwise(done)

    start = F.struct(F.lit(0).alias("x"), F.lit(0).alias("y"), F.lit(0).alias("edits"))
    return F.aggregate(places, start, advance, lambda done: gap(done, F.length(x), F.length(y)))


def alike(x: Column, y: Column, similarity: float) -> Column:
    """True if the edit distance of two lines is at most 1 - ``similarity`` of the longer one's length."""
    longer = F.greatest(F.length(x), F.length(y))
    allowed = F.floor((1 - similarity) * longer + 1e-9).cast("int")
    within = F.call_function("levenshtein", x, y, allowed) >= 0
    near = F.abs(F.length(x) - F.length(y)) <= allowed
    in_pieces = near & (missing_pieces(x, y) <= allowed) & ((edits_between_anchors(x, y) <= allowed) | within)
    return F.when(longer < PIECEWISE, within).otherwise(in_pieces)


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, line_no, group_id, copies, kept), one row for each line that has an equal or similar one anywhere.

    line_no counts from 0 between line feeds. kept is true for the first occurrence in a
    group, by doc_id and then line_no; copies counts the group's occurrences, and group_id is
    only a name for the group in this result. Lines without letters or digits are never
    repeated, nor are null texts. Rows with a null id are left out; a row that repeats an id
    adds occurrences.
    """
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    lines = texts.select("doc_id", F.posexplode(F.transform(F.split("text", "\n"), normal_line)).alias("line_no", "line")).where("line <> ''")
    lines = lines.select("doc_id", "line_no", "line", F.xxhash64("line").alias("k1"), F.xxhash64(F.lit(1), "line").alias("k2"))
    seen = written(lines.drop("line"), "lines")
    contents = written(
        seen.groupBy("k1", "k2").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("k1", "k2", F.col("k1").alias("node"), "first.*", "copies"), "contents")
    once = lines.groupBy("k1", "k2").agg(F.first("line").alias("line"))
    segments = once.where(F.length("line") * similarity < SHORT + 1).select(F.explode(segment_keys(F.col("line"), similarity)).alias("bucket"), F.col("k1").alias("node"), F.lit(0).cast("long").alias("bits"))
    members = written(block_members(once.where(F.length("line") >= SHORT)).unionAll(segments), "members")

    def profiled(nodes: DataFrame) -> DataFrame:
        at = contents.join(nodes, "node").groupBy("doc_id").agg(F.collect_list(F.struct("node", "line_no")).alias("at"))
        own = texts.join(at, "doc_id").select(F.split("text", "\n").alias("all"), F.explode("at").alias("at"))
        own = own.select("at.node", normal_line(F.get("all", F.col("at.line_no"))).alias("profile"))
        return written(own.dropDuplicates(["node"]), "texts")

    def similar(pairs: DataFrame) -> DataFrame:
        return pairs.where(alike(F.col("a_profile"), F.col("b_profile"), similarity)).select("a", "b")

    def similar_in_blocks(dealt: DataFrame) -> DataFrame:
        def partner(x: Column, y: Column) -> Column:
            apart = (F.col("i") == F.col("j")) | (x.part != y.part)
            return (x.node < y.node) & (x.group != y.group) & apart & near_bits(x.bits, y.bits, RADIUS) & alike(x.profile, y.profile, similarity)

        block = dealt.groupBy("bucket", "i", "j").agg(F.collect_list(F.struct("node", "bits", "group", "part", "profile")).alias("all"))
        found = F.transform("all", lambda x: F.transform(F.filter("all", lambda y: partner(x, y)), lambda y: F.struct(x.node.alias("a"), y.node.alias("b"))))
        return block.select(F.inline(F.flatten(found))).distinct()

    labels, _ = similar_groups(members, RADIUS, profiled, similar, similar_in_blocks)
    grouped = contents.join(labels, "node", "left").select("k1", "k2", "doc_id", "line_no", "copies", F.coalesce("group", "node").alias("group_id"))
    groups = grouped.groupBy("group_id").agg(F.sum("copies").alias("copies"), F.min(F.struct("doc_id", "line_no")).alias("first")).where("copies > 1")
    repeated = written(grouped.select("k1", "k2", "group_id").join(groups, "group_id"), "repeated")
    return seen.join(repeated, ["k1", "k2"]).select(
        "doc_id", "line_no", "group_id", "copies", ((F.col("doc_id") == F.col("first.doc_id")) & (F.col("line_no") == F.col("first.line_no"))).alias("kept"))
