"""Token counts and training shards with a byte-level BPE tokenizer.

For counts, texts are split before blanks that follow a character other than white space.  Byte-level BPE
never has a token across such a place, and special tokens hold no blank, so the tokens of the
pieces are those of the text.  Each distinct piece is encoded once.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from basketflow.llm.words import by_bytes, mix, per_text, text_bytes
from basketflow.session import materialize, work_area

def cut_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts cut before their safe blanks, and where each text's pieces begin, with the number of pieces.

    Characters beyond ASCII that share their first byte with a kind of white space count as such, so a
    blank behind one is not used.
    """
    data, bounds = text_bytes(texts)
    blank = np.flatnonzero(data[1:] == 0x20) + 1
    doubtful = (data[blank - 1] >= 0x80) & ((data[blank - 2] == 0xC2) | ((data[blank - 3] >= 0xE1) & (data[blank - 3] <= 0xE3)))
    begins = np.zeros(len(data) + 1, bool)
    begins[bounds] = begins[blank[(data[blank - 1] > 0x20) & ~doubtful]] = True
    starts = np.flatnonzero(begins)
    pieces = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data))
    return pieces, np.searchsorted(starts, bounds)


class TokenCounter:
    """Encodes each distinct piece once and remembers the lengths of pieces of about ``most_held`` characters in all."""

    def __init__(self, tokenizer_json: str, most_held: int = 4_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.most_held, self.held, self.size = most_held, {}, 0

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        pieces, first = cut_pieces(texts)
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if self.size > self.most_held:
            self.held, self.size = {}, 0
        new = [p for p in distinct if p not in self.held]
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.held.update(zip(new, map(len, found)))
        self.size += sum(map(len, new))
        lengths = np.array([self.held[p] for p in distinct], np.int64)[coded.indices.to_numpy()]
        return per_text(np.add, lengths, first, 0)


def read_tokenizer(path: str | None, default: str) -> str:
    """The tokenizer file as text; by default the file ``default`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], default), encoding="utf-8") as f:
        return f.read()


def _count(tokenizer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer.value)
        for batch in by_bytes(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counter.count(batch.column("text")))],
                                             ["doc_id", "n_bytes", "n_tokens"])
    return run


def count_tokens(documents: DataFrame, limit: int = 1024, tokenizer_path: str | None = None) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit for each row of documents (doc_id, text).

    Whole texts are encoded, in batches of about a megabyte, and only lengths come back.  Nothing is added, cut
    off or padded; special strings in a text are special tokens.  A null text counts as empty:
    0 bytes, 0 tokens.  Repeated rows come back repeated.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path, "byte_bpe_50k.json"))
    rows = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_count(tokenizer), f"doc_id {id_type}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024."""
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def permute(index: np.ndarray, size: int, key: int, rounds: int = 4) -> np.ndarray:
    """A keyed permutation of 0 .. size - 1: a Feistel network that walks on until it is back below ``size``."""
    half = max(1, -(-(size - 1).bit_length() // 2))
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & mask
        for k in range(rounds):
            left, right = right, left ^ (mix(right + np.uint64((key * rounds + k) * 0x9E3779B97F4A7C15 % (1 << 64))) & mask)
        out[todo] = left << shift | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


# How byte-level BPE splits a text before it merges bytes: contractions, words, numbers, signs, white space.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# Stands between texts that are encoded in one call.  Texts that hold it themselves are encoded one by one.
BETWEEN, BETWEEN_ID = "\U0010fffe|\U0010fffe", 1 << 16


def rank_encoding(ranks: str):
    """The encoding of a rank file: a line for each token, with its bytes in base64 and its id, all below 2 ** 16.

    BETWEEN is a special token of its own.
    """
    import tiktoken
    held = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    if max(held.values()) >= 1 << 16:
        raise ValueError("token ids need more than two bytes")
    return tiktoken.Encoding("ranks", pat_str=SPLITS, mergeable_ranks=held, special_tokens={BETWEEN: BETWEEN_ID})


class PieceTokens:
    """The tokens of a column of texts.  Each distinct piece is encoded once, and all of them in one call.

    counts: the number of tokens of each text.
    """

    def __init__(self, encoding, texts: pa.Array):
        pieces, first = cut_pieces(texts)
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary
        if pc.any(pc.match_substring(distinct, BETWEEN)).as_py():
            found = [encoding.encode_to_numpy(piece, disallowed_special=()) for piece in distinct.to_pylist()]
            self.lengths = np.array([len(x) for x in found])
            self.tokens = np.concatenate(found)
        else:
            joined = encoding.encode_to_numpy(BETWEEN.join(distinct.to_pylist()), allowed_special={BETWEEN}, disallowed_special=())
            cuts = np.flatnonzero(joined == BETWEEN_ID)
            self.lengths = np.diff(np.concatenate([[-1], cuts, [len(joined)]]))[:len(distinct)] - 1
            self.tokens = joined[joined != BETWEEN_ID]
        self.pieces = coded.indices.to_numpy()
        self.counts = per_text(np.add, self.lengths[self.pieces], first, 0)

    def stream(self, end_token: int) -> np.ndarray:
        """All texts behind each other, an end token behind each."""
        lengths = self.lengths[self.pieces]
        begins = (np.cumsum(self.lengths) - self.lengths)[self.pieces] - (np.cumsum(lengths) - lengths)
        place = np.arange(lengths.sum())
        out = np.full(len(place) + len(self.counts), end_token, np.uint16)
        out[place + np.repeat(np.arange(len(self.counts)), self.counts)] = self.tokens[place + np.repeat(begins, lengths)]
        return out


def _sequences(tokenizer, length: int, end_token: int, content: str):
    """The documents of one task, each with an end token, as a stream cut into equal sequences.

    ``content`` is what comes back for each: its doc_ids or its tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = rank_encoding(tokenizer.value)
        number, stream, ends, ids = 0, np.zeros(0, np.uint16), np.zeros(0, np.int64), pa.array([], pa.int64())
        for batch in by_bytes(batches, "text", 1 << 22):
            encoded = PieceTokens(encoding, batch.column("text"))
            ends = np.concatenate([ends, len(stream) + np.cumsum(encoded.counts + 1)])
            # Where only the documents are asked for, the stream's length is all that counts.
            new = encoded.stream(end_token) if content == "tokens" else np.zeros(len(batch) + encoded.counts.sum(), np.uint16)
            stream = np.concatenate([stream, new])
            ids = pa.concat_arrays([ids, batch.column("doc_id")])
            whole = len(stream) // length
            yield rows(number, stream[:whole * length], ends, ids)
            number, stream, ends = number + whole, stream[whole * length:], ends - whole * length
            ids, ends = ids.filter(pa.array(ends > 0)), ends[ends > 0]
        if len(stream):
            yield rows(number, np.pad(stream, (0, length - len(stream)), constant_values=end_token), ends, ids)

    def rows(number: int, stream: np.ndarray, ends: np.ndarray, ids: pa.Array) -> pa.RecordBatch:
        begin = np.arange(0, len(stream), length)
        held = tokens(stream) if content == "tokens" else documents(begin, ends, ids)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(begin), TaskContext.get().partitionId(), np.int32)),
                                           pa.array(number + np.arange(len(begin))), held], ["task", "number", content])

    def tokens(stream: np.ndarray) -> pa.Array:
        records = [None, pa.py_buffer(np.ascontiguousarray(stream))]
        return pa.Array.from_buffers(pa.binary(2 * length), len(stream) // length, records).cast(pa.binary())

    def documents(begin: np.ndarray, ends: np.ndarray, ids: pa.Array) -> pa.Array:
        low, high = np.searchsorted(ends, begin, "right"), np.searchsorted(ends[:-1], begin + length, "left") + 1
        inside = np.concatenate([[0], np.cumsum(high - low)])
        held = ids.take(pa.array(np.arange(inside[-1]) + np.repeat(low - inside[:-1], high - low)))
        return pa.ListArray.from_arrays(pa.array(inside, pa.int32()), held)
    return run


def write_training_order(documents: DataFrame, folder: str, length: int = 1024, shard_sequences: int = 8192,
                         key: int = 1, end_token: int = 50256, tokenizer_path: str | None = None,
                         most_tasks: int = 20_000) -> DataFrame:
    """Write all tokens of documents (integer doc_id, text) to ``folder`` in a random training order.

    Sequences hold ``length`` ids of two bytes, low byte first.  A keyed permutation gives each
    its slot, and ``shard=k`` holds slots k * shard_sequences on, in order, as one file of records of
    equal size: the ids and a line feed.  So slot s begins at byte (s mod shard_sequences) *
    (2 * length + 1), and a reader resumes anywhere.  Texts follow each other with an end token
    between; only the last sequence of an input split is padded, with end tokens.  Special strings in a text
    are ordinary text, so no text can hold an end token.

    The texts are encoded twice: first to learn how many sequences each task has, then to send every sequence to the task
    of its shard.  So tokens are never stored on the way, but ``documents`` must read the same both times, as stored tables
    do.  Each shard has a task of its own, up to ``most_tasks``; beyond that neighbours share one.

    Returns slot, shard, byte_offset and doc_ids of each sequence.  Null and empty texts have no tokens
    and are in no sequence; without any other text nothing is written.  Repeated rows are written repeatedly.
    """
    spark = documents.sparkSession
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path, "byte_bpe_50k.tiktoken"))
    texts = documents.where("length(text) > 0").select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def sequences(content: str, kind: str) -> DataFrame:
        return texts.mapInArrow(_sequences(tokenizer, length, end_token, content), f"task int, number long, {content} {kind}")
    index = materialize(sequences("doc_ids", "array<long>"), "sequences")
    tasks = index.groupBy("task").agg(F.count("*").alias("n"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = materialize(tasks.select("task", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "tasks")
    size = int(tasks.agg(F.sum("n")).first()[0] or 0)

    @F.pandas_udf("long")
    def slot_of(index: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), size, key))

    def placed(rows: DataFrame) -> DataFrame:
        # One row for each task of the scan.
        return (rows.join(F.broadcast(tasks), "task").withColumn("slot", slot_of(F.col("before") + F.col("number")))
                .withColumn("shard", F.floor(F.col("slot") / shard_sequences)))
    if size:
        shards = -(-size // shard_sequences)
        writers = min(shards, most_tasks)
        (placed(sequences("tokens", "binary")).select("slot", "shard", F.col("tokens").cast("string").alias("value"))
         .repartitionById(writers, F.floor(F.col("shard") * writers / shards).cast("int")).sortWithinPartitions("shard", "slot")
         .select("shard", "value").write.partitionBy("shard").text(folder))
    return placed(index).select("slot", "shard", (F.col("slot") % shard_sequences * (2 * length + 1)).alias("byte_offset"), "doc_ids")


def read_training_order(spark: SparkSession, folder: str, length: int = 1024, shard_sequences: int = 8192,
                        first_slot: int = 0) -> DataFrame:
    """(slot, tokens) from ``first_slot`` on, from the shards that hold them."""
    shards = spark.read.format("binaryFile").load(folder).where(F.col("shard") >= first_slot // shard_sequences)
    record = 2 * length + 1
    at = F.explode(F.expr(f"sequence(0L, length div {record} - 1)"))
    slots = shards.select("shard", "content", at.alias("at")).select(
        (F.col("shard") * shard_sequences + F.col("at")).alias("slot"),
        F.substring("content", (F.col("at") * record + 1).cast("int"), F.lit(2 * length)).alias("tokens"))
    return slots.where(F.col("slot") >= first_slot)


def document_training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as shuffled sequences of 1,024 token ids, and where each of them lies."""
    return write_training_order(spark.read.parquet(f"{tables_dir}/documents.parquet"), work_area(spark, "training-order"))
