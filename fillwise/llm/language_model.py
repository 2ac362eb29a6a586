"""Score texts with a bigram model smoothed by deleted interpolation.

The chance of a word after another mixes three maximum-likelihood estimates: of the pair,
of the word alone, and of any word at all.  How much each counts depends on how often the
first word was seen.  These weights are learned by expectation-maximisation on a tenth of
the learned texts, with all counts taken from the other nine tenths.

Counts never gather in one place.  Texts travel as *blocks* of a few megabytes.  A block
sends its distinct words and pairs, by ranges of their hashes, to the tasks that add up
the counts, and gets back the totals in the order in which it asked.  A word or pair thus
travels once for each block that holds it, however common it is, and the number of ranges
follows the size of the corpus.

Words are runs of characters other than ASCII white space, with A-Z in lower case; each
text ends with an end mark, which also stands before its first word.  Null texts count as
empty.  Repeated rows are separate texts.  Pairs are told apart by 40 bits within their
range, so in a few million of them two may share their counts.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fillwise.llm.common import stage

BLOCK_BYTES = 4 << 20
#: Text whose words and pairs are counted in one range.
RANGE_BYTES = 10 << 20
#: One of so many learned texts is held out to learn the mixture weights.
HELD_OUT_PARTS = 10
WORD, PAIR = 1, 2
KEY_BYTES = {WORD: 8, PAIR: 5}
END = b"\n"
#: A-Z in lower case, and every white space as a space.
FOLD = bytes.maketrans(string.ascii_uppercase.encode() + b"\t\n\v\f\r", string.ascii_lowercase.encode() + b"     ")
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Steps for each doubling in which estimates are told apart while weights are learned.
STEPS = 8
NEVER = -10_000
MAX_ROUNDS = 200


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block: what to keep of its texts, which are learned, and the texts."""
    for batch in batches:
        held_out = batch["held_out"].to_numpy(zero_copy_only=False)
        sizes = pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)
        for held in (False, True):
            rows = np.flatnonzero(held_out == held)
            edges = np.flatnonzero(np.diff(np.cumsum(sizes[rows], dtype=np.int64) // BLOCK_BYTES)) + 1
            for some in np.split(rows, edges) if len(rows) else []:
                part = batch.take(pa.array(some))
                body = b"".join(t.translate(FOLD) + b" \n " for t in part["text"].cast(pa.binary()).to_pylist())
                ends = pa.array([0, len(some)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([held]), pa.ListArray.from_arrays(ends, part["kept"]), pa.ListArray.from_arrays(ends, part["learned"]),
                     pa.array([len(body)]), pa.array([zlib.compress(body, 1)])], ["held", "kept", "learned", "bytes", "body"])


class Block:
    """The words and pairs of some texts, each numbered in the order of its hashes."""

    def __init__(self, body: bytes, learned: np.ndarray):
        found = pc.split_pattern(pa.array([zlib.decompress(body)], pa.binary()), b" ").values
        coded = found.filter(pc.greater(pc.binary_length(found), 0)).dictionary_encode()
        spelled = coded.dictionary.to_pylist()
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, spelled), np.uint64, len(spelled))
        order = np.argsort(hashes)
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        words = place[coded.indices.to_numpy(zero_copy_only=False)]
        is_end = words == place[spelled.index(END)]
        self.text_of = np.cumsum(is_end) - is_end
        self.learned = learned[self.text_of]
        self.texts = len(learned)
        before = np.roll(words, 1)
        mixed = (hashes[order][before] * GOLDEN) ^ hashes[order][words]
        mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        pair_keys, first, pairs = np.unique(mixed ^ (mixed >> np.uint64(31)), return_index=True, return_inverse=True)
        self.keys = {WORD: hashes[order], PAIR: pair_keys}
        self.of = {WORD: words, PAIR: pairs}
        self.pair_before, self.pair_word = before[first], words[first]

    def by_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text_of, values, self.texts)


def _planes(counts: np.ndarray) -> bytes:
    """All lowest bytes first, then the next ones: small counts then compress well."""
    return counts.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def _ask(ranges: int):
    """What each block needs counted, and how often its learned texts hold it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = Block(batch["body"][row].as_py(), batch["learned"][row].values.to_numpy(zero_copy_only=False))
                out = []
                for kind, keys in block.keys.items():
                    counts = np.bincount(block.of[kind], block.learned, len(keys))
                    of_range = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
                    edges = [0, *(np.flatnonzero(np.diff(of_range)) + 1), len(keys)]
                    raw = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES[kind]]
                    out += [(kind, int(of_range[a]), raw[a:b].tobytes(), _planes(counts[a:b])) for a, b in zip(edges, edges[1:])]
                columns = [pa.array(c) for c in zip(*out)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch["block"][row].as_py()] * len(out)), pa.array([batch["held"][row].as_py()] * len(out)), *columns],
                    ["block", "held", "kind", "range", "keys", "counts"])
    return run


def _count(table: pa.Table) -> pa.Table:
    """Answer all blocks that ask about one range of words or pairs."""
    kind = table["kind"][0].as_py()
    width = KEY_BYTES[kind]
    asked = table["keys"].to_pylist()
    sizes = np.array([len(k) // width for k in asked])
    raw = np.zeros((sizes.sum(), 8), np.uint8)
    raw[:, :width] = np.frombuffer(b"".join(asked), np.uint8).reshape(-1, width)
    distinct, where = np.unique(raw.view("<u8").ravel(), return_inverse=True)
    counts = np.concatenate([_from_planes(c) for c in table["counts"].to_pylist()])
    held = table["held"].to_numpy()
    total = np.bincount(where, counts, len(distinct))
    rest = np.bincount(where, counts * ~np.repeat(held, sizes), len(distinct))
    ends = np.cumsum(sizes)
    answers = [(_planes(total[where[e - n:e]]), _planes(rest[where[e - n:e]]) if h else None) for n, e, h in zip(sizes, ends, held)]
    only_first = [True] + [False] * (len(sizes) - 1)
    sums = [int(np.count_nonzero(total)), int(total.sum()), int(np.count_nonzero(rest)), int(rest.sum())]
    return pa.table([table["block"], table["held"], table["kind"], table["range"],
                     pa.array([a for a, _ in answers], pa.binary()), pa.array([r for _, r in answers], pa.binary()),
                     *[pa.array([s if f else 0 for f in only_first], pa.int64()) for s in sums]],
                    ["block", "held", "kind", "range", "total", "rest", "types", "tokens", "rest_types", "rest_tokens"])


ANSWER = ("block long, held boolean, kind long, range long, total binary, rest binary, "
          "types long, tokens long, rest_types long, rest_tokens long")


class Estimates:
    """The maximum-likelihood estimates for the pairs of a block, and how often their first word occurs."""

    def __init__(self, blocks: pa.Table, answers: pa.Table, column: str, tokens: int):
        self.block = Block(blocks["body"][0].as_py(), blocks["learned"][0].values.to_numpy(zero_copy_only=False))
        answers = answers.sort_by([("kind", "ascending"), ("range", "ascending")])
        counts = {kind: np.concatenate([_from_planes(c) for c in answers.filter(pc.equal(answers["kind"], kind))[column].to_pylist()])
                  for kind in (WORD, PAIR)}
        self.words = counts[WORD]
        seen = self.words[self.block.pair_before]
        self.after = counts[PAIR] / np.maximum(seen, 1)
        self.alone = self.words[self.block.pair_word] / max(tokens, 1)
        self.bucket = np.where(seen > 0, np.log2(np.maximum(seen, 1)).astype(np.int64) + 1, 0)


def _tally(tokens: int, types: int):
    """How often the held-out texts meet each combination of estimates."""
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        found = Estimates(blocks, answers, "rest", tokens)
        n = np.bincount(found.block.of[PAIR], minlength=len(found.after))
        steps = [np.where(p > 0, np.round(STEPS * np.log2(np.maximum(p, 1e-300) * (types + 1))), NEVER).astype(np.int64)
                 for p in (found.after, found.alone)]
        cells, where = np.unique(np.stack([found.bucket, *steps]), axis=1, return_inverse=True)
        return pa.table([*cells, np.bincount(where.ravel(), n).astype(np.int64)], ["bucket", "after", "alone", "n"])
    return run


def learn_weights(cells: np.ndarray) -> np.ndarray:
    """The weights of pair, word and uniform estimate for each bucket, by expectation-maximisation.

    ``cells`` has rows of bucket, the steps of both estimates over the uniform one, and a
    count.  A bucket starts from the weights of all buckets together, and keeps them where
    the held-out texts never meet it.
    """
    bucket, n = cells[:, 0].astype(int), cells[:, 3].astype(float)
    chances = np.ones((len(cells), 3))
    chances[:, :2] = np.where(cells[:, 1:3] == NEVER, 0, 2.0 ** (cells[:, 1:3] / STEPS))

    def settle(group: np.ndarray, weights: np.ndarray, prior: float) -> np.ndarray:
        start = weights
        for _ in range(MAX_ROUNDS):
            part = weights[group] * chances
            part *= (n / part.sum(axis=1))[:, None]
            new = prior * start
            np.add.at(new, group, part)
            new /= new.sum(axis=1, keepdims=True)
            done = np.abs(new - weights).max() < 1e-7
            weights = new
            if done:
                break
        return weights

    common = settle(np.zeros(len(cells), int), np.full((1, 3), 1 / 3), 1.0)
    weights = settle(bucket, np.repeat(common, 65, axis=0), 1.0)
    weights[0, 0] = 0  # nothing is known of what follows a word never seen
    return weights / weights.sum(axis=1, keepdims=True)


def _score(tokens: int, types: int, weights: np.ndarray):
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        found = Estimates(blocks, answers, "total", tokens)
        block, mix = found.block, weights[found.bucket]
        chance = np.log10(mix[:, 0] * found.after + mix[:, 1] * found.alone + mix[:, 2] / (types + 1))
        base = np.log10((found.words + 0.1) / (tokens + 0.1 * (types + 1)))
        words = block.of[WORD]
        return pa.table([blocks["kept"][0].values, block.by_text(np.ones(len(words))).astype(np.int64),
                         block.by_text(found.words[words] > 0).astype(np.int64), block.by_text(base[words]),
                         block.by_text(chance[block.of[PAIR]])], ["kept", "n_tokens", "n_known", "base_score", "score"])
    return run


def score_texts(documents: DataFrame, learned: Column, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with the log10 probability of its text.

    The model learns from the rows where ``learned`` holds.  Further columns: ``n_tokens``,
    ``n_known`` (tokens that the model has seen), ``train_tokens`` (all that it has learned
    from) and ``base_score``, the log10 probability by single words with 0.1 added to each count.
    """
    learns = F.coalesce(learned, F.lit(False))
    rows = documents.select(F.struct(*keep).alias("kept"), F.coalesce(text, F.lit("")).alias("text"), learns.alias("learned"),
                            (learns & (F.pmod(F.xxhash64(text), F.lit(HELD_OUT_PARTS)) == 0)).alias("held_out"))
    kept = rows.schema["kept"].dataType.simpleString()
    blocks = stage(rows.mapInArrow(_pack_blocks, f"held boolean, kept array<{kept}>, learned array<boolean>, bytes long, body binary")
                   .withColumn("block", F.monotonically_increasing_id()), "text-blocks")
    ranges = math.ceil((blocks.agg(F.sum("bytes")).first()[0] or 1) / RANGE_BYTES)
    asked = blocks.select("block", "held", "learned", "body").mapInArrow(
        _ask(ranges), "block long, held boolean, kind long, range long, keys binary, counts binary")
    answers = stage(asked.groupBy("kind", "range").applyInArrow(_count, ANSWER), "word-counts")
    sums = answers.where(F.col("kind") == WORD).agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("types", "tokens", "rest_types", "rest_tokens")])
    types, tokens, rest_types, rest_tokens = sums.first()

    held = (blocks.where("held").groupBy("block").cogroup(answers.where("held").groupBy("block"))
            .applyInArrow(_tally(rest_tokens, rest_types), "bucket long, after long, alone long, n long"))
    cells = held.groupBy("bucket", "after", "alone").agg(F.sum("n")).toPandas().to_numpy(dtype=np.int64)
    return (blocks.groupBy("block").cogroup(answers.groupBy("block"))
            .applyInArrow(_score(tokens, types, learn_weights(cells)),
                          f"kept {kept}, n_tokens long, n_known long, base_score double, score double")
            .select("kept.*", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"))
