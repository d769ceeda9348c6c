"""Align the tokens that two tokenizers make of the same text."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelforge.llm.stretches import byte_tokens, cut_texts, cuts, piece_tokens
from labelforge.llm.words import text_slices
from labelforge.session import checkpoint, fresh_dir, ship_package

#: So many neighbouring fragments are joined at each level of the tree.
FAN = 16
#: A slice is one row of several megabytes.  Row groups are checked after every row and closed at 16 MB,
#: so neither the writer nor a batch of the reader, which ends with its row group, holds many slices.
SLICE_FILES = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}
#: So many slices get their counts back in one task.
SLICES_PER_TASK = 4


@dataclass
class Fragment:
    """The ends of a byte range of a text; the groups between them are closed.

    ``first`` comes before the first place where no token of either tokenizer can cross, ``last``
    after the last such place, the one that range ``opened`` holds.  Without such a place all is
    ``first``, and ``last`` is None.
    """

    first: bytes
    last: bytes | None = None
    opened: int = -1


def join(left: Fragment, right: Fragment) -> tuple[Fragment, tuple[int, bytes] | None]:
    """The fragment of two neighbours, and the text closed where they meet with its place.

    Joining is associative: fragments of a text may be joined in any grouping.
    """
    if left.last is None:
        return Fragment(left.first + right.first, right.last, right.opened), None
    if right.last is None:
        return Fragment(left.first, left.last + right.first, left.opened), None
    return Fragment(left.first, right.last, right.opened), (2 * left.opened + 1, left.last + right.first)


class Vocabulary:
    """The bytes of every token, end to end."""

    def __init__(self, tokens: list[bytes]):
        self.widths = np.array([len(token) for token in tokens], np.int64)
        self.starts = np.cumsum(self.widths) - self.widths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.names = pa.array([str(i) for i in range(len(tokens))], pa.large_string())

    def spell(self, ids: np.ndarray) -> np.ndarray:
        widths = self.widths[ids]
        shift = self.starts[ids] - (np.cumsum(widths) - widths)
        return self.data[np.repeat(shift, widths) + np.arange(widths.sum())]


@lru_cache(maxsize=1)
def _vocabularies(tokenizer_json: str, piece_model: bytes) -> tuple[Vocabulary, Vocabulary]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    # The printable stand-ins of bytes in byte-level vocabularies: bytes that have none come after 255.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    tokenizer = Tokenizer.from_str(tokenizer_json)
    added = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    left = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab().items():
        left[i] = token.encode() if token in added else bytes(byte_of[c] for c in token)
    pieces = SentencePieceProcessor(model_proto=piece_model)
    right = [
        bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
        for i in range(pieces.vocab_size())
    ]
    return Vocabulary(left), Vocabulary(right)


def _lists(offsets: np.ndarray, values: pa.Array, separator: str) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values), pa.scalar(separator, values.type))


@dataclass
class Alignment:
    """What aligning several texts gave: counts and groups for each, and their linked pairs of ids.

    Text ``d`` has the pairs ``pairs[codes[offsets[d]:offsets[d + 1]]]``, each so many ``times``.
    """

    counts: dict[str, np.ndarray]
    groups: pa.Array
    faithful: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    times: np.ndarray
    pairs: np.ndarray


def align(texts: pa.Array, tokenizer_json: str, piece_model: bytes) -> Alignment:
    """Align texts that begin with a space, each distinct stretch once.

    Between two neighbouring ends of tokens, whichever tokenizer they come from, lies exactly one
    link: the token of each side that covers it.  A text that the tokens of one side don't spell
    is not ``faithful`` and has no tokens.
    """
    cut = cut_texts(texts)
    sizes = np.array([len(s) for s in cut.distinct], np.int64)
    data, spelled, sides = np.frombuffer(b"".join(cut.distinct), np.uint8), np.ones(len(sizes), bool), []
    for memory, vocabulary in zip((byte_tokens(tokenizer_json, False), piece_tokens(piece_model)), _vocabularies(tokenizer_json, piece_model)):
        found = memory.ids(cut.distinct)
        ids, counts = np.frombuffer(b"".join(found), np.int32), np.array([len(x) // 4 for x in found], np.int64)
        owner = np.repeat(np.arange(len(sizes)), counts)
        same = np.bincount(owner, vocabulary.widths[ids], len(sizes)) == sizes
        wrong = vocabulary.spell(ids[same[owner]]) != data[np.repeat(same, sizes)]
        same[np.repeat(np.flatnonzero(same), sizes[same])[wrong]] = False
        spelled &= same
        sides.append((ids, owner, vocabulary))
    (a, a_ends, a_names), (b, b_ends, b_names) = ((ids[spelled[owner]], np.cumsum(v.widths[ids[spelled[owner]]]), v.names) for ids, owner, v in sides)
    ending = np.zeros((2, int(sizes[spelled].sum()) + 1), bool)
    ending[0, a_ends] = ending[1, b_ends] = True
    ends = np.flatnonzero(ending[0] | ending[1])
    at_a, at_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
    common = ending[0, ends] & ending[1, ends]
    pairs, code = np.unique(a[at_a].astype(np.int64) << 32 | b[at_b], return_inverse=True)

    # Where the tokens, groups and links of each distinct stretch begin.
    stops = np.concatenate([[0], np.cumsum(np.where(spelled, sizes, 0))])
    of_a, of_b, of_link, of_group = (np.searchsorted(x, stops, "right") for x in (a_ends, b_ends, ends, ends[common]))
    joined = [_lists(np.concatenate([[0], at[common] + 1]), names.take(pa.array(ids)), ",") for ids, at, names in ((a, at_a, a_names), (b, at_b, b_names))]
    groups = _lists(of_group, pc.binary_join_element_wise(*joined, pa.scalar("|", pa.large_string())), ";")

    def per_text(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values[cut.codes])])
        return sums[cut.offsets[1:]] - sums[cut.offsets[:-1]]

    faithful = (per_text((~spelled).astype(np.int64)) == 0) & (np.diff(cut.offsets) > 0)
    counts = {name: per_text(np.diff(x)) * faithful for name, x in zip(("n_a", "n_b", "n_groups", "n_links"), (of_a, of_b, of_group, of_link))}
    links = np.where(np.repeat(faithful, np.diff(cut.offsets)), np.diff(of_link)[cut.codes], 0)
    owner = np.repeat(np.repeat(np.arange(len(texts)), np.diff(cut.offsets)), links)
    link = np.repeat(of_link[cut.codes] - (np.cumsum(links) - links), links) + np.arange(links.sum())
    keys = np.sort(owner << 32 | code[link])
    new = np.flatnonzero(np.concatenate([[True], np.diff(keys) != 0])) if len(keys) else np.zeros(0, np.int64)
    times = np.diff(np.append(new, len(keys)))
    offsets = np.searchsorted(keys[new] >> 32, np.arange(len(texts) + 1))
    of_text = pc.if_else(pa.array(faithful), _lists(cut.offsets, groups.take(pa.array(cut.codes)), ";"), pa.scalar("", pa.large_string()))
    return Alignment(counts, of_text, faithful, offsets, keys[new] & 0xFFFFFFFF, times, pairs)


def _sections(docs: DataFrame, chunk: int, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Whole short texts ``id, text``, and long ones as ``id, row, place, text``, cut where no token can cross.

    Tasks take byte ranges of ``chunk`` bytes of a long text, whatever they hold.  Each closes what
    it can; the open ends are joined in a tree, ``FAN`` neighbours at a time.
    """
    source = docs.select(F.col(id_col).alias("id"), F.concat(F.lit(" "), F.coalesce(text_col, F.lit(""))).cast("binary").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    size = F.octet_length("text")
    long_texts = checkpoint(source.where(size > chunk).withColumn("row", F.monotonically_increasing_id()))
    ranges = long_texts.select("id", "row", "text", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((size - 1) / chunk))).alias("k"))
    ranges = ranges.select("id", "row", "k", F.substring("text", (F.col("k") * chunk + 1).cast("int"), F.lit(chunk)).alias("text")).repartition("row", "k")
    fields = f"id {id_type}, row long, k long, first binary, last binary, opened long, place long, text binary"
    names = ["id", "row", "k", "first", "last", "opened", "place", "text"]

    def table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*rows) if rows else [()] * len(names), schema.types)], names)

    def schema_of(kind: pa.DataType) -> pa.Schema:
        return pa.schema(list(zip(names, [kind, pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.binary()])))

    def close(batches):
        for batch in batches:
            rows = []
            for doc, row, k, text in zip(*(column.to_pylist() for column in batch.columns)):
                at = np.sort(cuts(np.frombuffer(text, np.uint8), np.array([0, len(text)])))
                if not len(at):
                    rows.append((doc, row, k, text, None, -1, None, None))
                    continue
                rows.append((doc, row, k, text[: at[0]], text[at[-1] :], k, None, None))
                if at[0] < at[-1]:
                    rows.append((doc, row, k, None, None, None, 2 * k, text[at[0] : at[-1]]))
            yield table(rows, schema_of(batch.schema.field("id").type))

    def meet(fragments: pa.Table) -> pa.Table:
        rows, whole = [], None
        for doc, row, k, first, last, opened in sorted(zip(*(fragments.column(c).to_pylist() for c in names[:6])), key=lambda r: r[2]):
            mine, closed = Fragment(first, last, opened), None
            whole, closed = (mine, None) if whole is None else join(whole, mine)
            if closed:
                rows.append((doc, row, k, None, None, None, *closed))
        rows.append((doc, row, k // FAN, whole.first, whole.last, whole.opened, None, None))
        return pa.Table.from_batches([table(rows, schema_of(fragments.schema.field("id").type))])

    level = checkpoint(ranges.mapInArrow(close, fields))
    sections = level.where("place is not null")
    for _ in range(_depth(long_texts.agg(F.max(size)).first()[0] or 0, chunk)):
        level = checkpoint(level.where("place is null").groupBy("row", F.floor(F.col("k") / FAN)).applyInArrow(meet, fields))
        sections = sections.union(level.where("place is not null"))
    ends = level.where("place is null")
    head, tail = ends.withColumns({"place": F.lit(-1).cast("long"), "text": F.col("first")}), ends.withColumns({"place": 2 * F.col("opened") + 1, "text": F.col("last")})
    sections = sections.union(head).union(tail.where("text is not null"))
    return source.where(size <= chunk), sections.select("id", "row", "place", "text")


def _depth(longest: int, chunk: int) -> int:
    ranges, depth = -(-longest // chunk), 0
    while ranges > 1:
        ranges, depth = -(-ranges // FAN), depth + 1
    return depth


def align_tokens(
    docs: DataFrame, tokenizer_json: str, piece_model: bytes, chunk: int = 1 << 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How the tokens of a byte-level tokenizer (a) and of a piece model (b) relate, for every row.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.  Both
    encode a space and the text; special strings are plain text.  Groups are the least runs of
    tokens that end at the same byte on both sides; ``token_groups`` returns them, and the digest
    is of its text.  A link is a pair of tokens that share a byte.  A pair of ids counts as often
    as it is linked in the whole table; ``count_sum`` adds that up over a document's links, and
    ``n_best`` are the links whose pair no other pair of the same b id exceeds.

    Null and empty texts, and texts that the tokens of one side don't spell, have no tokens: all
    numbers are 0 and the digest is empty.  Repeated rows and rows without an id count each for
    itself.  Columns other than the id and the text are not read.

    Tasks write, for each slice of documents, how often each pair is linked in each document.  The
    pairs of a slice, each once, are then joined with their counts and grouped with it as rows.  The
    number of tasks that do so follows that of the slices, which bounds what each one holds.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast((tokenizer_json, piece_model))
    short, long_texts = _sections(docs, chunk, id_col, text_col)
    id_type = short.schema["id"].dataType.simpleString()
    numbers = ("n_a", "n_b", "n_groups", "n_links")
    of_text = f"id: {id_type}, faithful: boolean, " + ", ".join(f"{c}: long" for c in numbers) + ", groups: string, n_pairs: int"
    schema = f"slice long, row long, place long, texts array<struct<{of_text}>>, codes array<int>, times array<int>, pairs array<long>, linked array<long>"

    def count_links(batches, whole):
        number = TaskContext.get().partitionId() << 32
        for part in text_slices(batches, max_bytes=2 << 20 if whole else 0):  # a section is a slice of its own
            found = align(part.column("text"), *shared.value)
            groups = [hashlib.sha256(text.as_buffer()).hexdigest() if text.as_buffer().size else "" for text in found.groups] if whole else found.groups.to_pylist()
            texts = [part.column("id"), pa.array(found.faithful), *(pa.array(found.counts[c]) for c in numbers), pa.array(groups, pa.string()), pa.array(np.diff(found.offsets), pa.int32())]
            texts = pa.StructArray.from_arrays(texts, ["id", "faithful", *numbers, "groups", "n_pairs"])
            linked = np.bincount(found.codes, found.times, len(found.pairs)).astype(np.int64)
            lists = [texts, pa.array(found.codes, pa.int32()), pa.array(found.times, pa.int32()), pa.array(found.pairs), pa.array(linked)]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists]
            places = [pa.nulls(1, pa.int64())] * 2 if whole else [part.column("row"), part.column("place")]
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *places, *lists], ["slice", "row", "place", "texts", "codes", "times", "pairs", "linked"])
            number += 1

    paths = [fresh_dir(spark, "alignment") for _ in range(2)]
    short.mapInArrow(partial(count_links, whole=True), schema).write.options(**SLICE_FILES).parquet(paths[0])
    long_texts.mapInArrow(partial(count_links, whole=False), schema).write.options(**SLICE_FILES).parquet(paths[1])
    slices = spark.read.parquet(paths[0]).unionByName(spark.read.parquet(paths[1]).withColumn("slice", -1 - F.col("slice")))

    # A long text without tokens in one section has none at all.
    unlike = slices.where("row is not null and not texts[0].faithful").select("row").distinct()
    asked = slices.select("slice", "row", F.posexplode(F.arrays_zip("pairs", "linked"))).select("slice", "row", F.col("pos").alias("code"), "col.pairs", "col.linked")
    asked = asked.where("linked > 0").join(unlike, "row", "left_anti")
    counts = asked.groupBy("pairs").agg(F.sum("linked").alias("n"))
    most = counts.groupBy((F.col("pairs").bitwiseAND(0xFFFFFFFF)).alias("b")).agg(F.max("n").alias("most"))
    counts = counts.join(most, F.col("pairs").bitwiseAND(0xFFFFFFFF) == F.col("b")).select("pairs", "n", (F.col("n") == F.col("most")).alias("best"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-slices.count() // SLICES_PER_TASK))
    answers = asked.join(checkpoint(counts), "pairs").select(F.col("slice").alias("of"), "code", "n", "best").repartition(tasks, "of")

    sums = f"id {id_type}, row long, place long, faithful boolean, " + ", ".join(f"{c} long" for c in (*numbers, "n_best", "count_sum")) + ", groups string"

    def add_up(mine: pa.Table, answer: pa.Table) -> pa.Table:
        """The sums of one slice's texts; ``answer`` has a row for each of its pairs that counts."""
        one = mine.combine_chunks().to_batches()[0]
        texts, codes, times = (one.column(c)[0].values for c in ("texts", "codes", "times"))
        values, code = np.zeros((2, one.column("n_pairs")[0].as_py()), np.int64), answer.column("code").to_numpy()
        values[0, code], values[1, code] = answer.column("best").to_numpy(), answer.column("n").to_numpy()
        ends = np.concatenate([[0], np.cumsum(texts.field("n_pairs").to_numpy())])
        totals = []
        for value in values:
            running = np.concatenate([[0], np.cumsum(value[codes.to_numpy()] * times.to_numpy())])
            totals.append(running[ends[1:]] - running[ends[:-1]])
        places = [pa.array([one.column(c)[0].as_py()] * len(texts), pa.int64()) for c in ("row", "place")]
        columns = [texts.field("id"), *places, *(texts.field(c) for c in ("faithful", *numbers)), *map(pa.array, totals), texts.field("groups")]
        return pa.Table.from_arrays(columns, ["id", "row", "place", "faithful", *numbers, "n_best", "count_sum", "groups"])

    counted = slices.select("slice", "row", "place", "texts", "codes", "times", F.size("pairs").alias("n_pairs")).repartition(tasks, "slice")
    added = counted.groupBy("slice").cogroup(answers.groupBy("of")).applyInArrow(add_up, sums)
    names = [id_col, *numbers, "n_best", "count_sum", "groups_sha256"]
    result = f"`{id_col}` {id_type}, " + ", ".join(f"{c} long" for c in names[1:-1]) + ", groups_sha256 string"

    def close_texts(batches):
        """Add up the sections of each long text, which follow each other in order."""
        row = None
        for batch in batches:
            done = []
            for section in batch.to_pylist():
                if section["row"] != row:
                    if row is not None:
                        done.append((doc, total, digest, faithful))
                    row, doc, total, digest, faithful = section["row"], section["id"], np.zeros(6, np.int64), None, True
                total = total + [section[c] for c in names[1:-1]]
                faithful &= section["faithful"]
                if digest is None:
                    digest = hashlib.sha256()
                else:
                    digest.update(b";")
                digest.update(section["groups"].encode())
            yield _closed(done, batch.schema.field("id").type, names)
            kind = batch.schema.field("id").type
        if row is not None:
            yield _closed([(doc, total, digest, faithful)], kind, names)

    whole = added.where("row is null").select(F.col("id").alias(id_col), *names[1:-1], F.col("groups").alias("groups_sha256"))
    parts = added.where("row is not null").repartition("row").sortWithinPartitions("row", "place")
    return whole.union(parts.mapInArrow(close_texts, result))


def _closed(done: list[tuple], kind: pa.DataType, names: list[str]) -> pa.RecordBatch:
    totals = np.array([total * faithful for _, total, _, faithful in done], np.int64).reshape(-1, 6)
    digests = [digest.hexdigest() if faithful else "" for _, _, digest, faithful in done]
    return pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], kind), *map(pa.array, totals.T), pa.array(digests, pa.string())], names)


def token_groups(
    docs: DataFrame, tokenizer_json: str, piece_model: bytes, chunk: int = 1 << 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, place, groups``: the aligned ids of every text as ``a1,a2|b1;a3|b2,b3``.

    Texts of over ``chunk`` bytes come in several rows, in order of ``place``.  A row without
    tokens has empty groups.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))
    short, long_texts = _sections(docs, chunk, id_col, text_col)
    id_type = short.schema["id"].dataType.simpleString()

    def spell(batches):
        for part in text_slices(batches, max_bytes=2 << 20):
            groups = align(part.column("text"), *shared.value).groups.cast(pa.string())
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("place"), groups], [id_col, "place", "groups"])

    texts = short.withColumn("place", F.lit(0).cast("long")).select("id", "place", "text").union(long_texts.select("id", "place", "text"))
    return texts.mapInArrow(spell, f"`{id_col}` {id_type}, place long, groups string")
