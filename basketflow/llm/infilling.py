"""Fill-in-the-middle examples: texts whose middle part is moved to the end, and their way back.

A text is cut into prefix, middle and suffix.  Each part gets a sentinel in front, and neighbouring
parts change places by rotation: turning a whole stretch around and then each of its two parts moves
them past each other inside one buffer.  The same rotation the other way round restores the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from basketflow.llm.words import add_to_rows, text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
PLAIN, PSM, SPM = "plain", "psm", "spm"


def rotate(buffer: np.ndarray, begin: int, cut: int, end: int) -> None:
    """Swap buffer[begin:cut] and buffer[cut:end] in place, by three reversals."""
    for low, high in ((begin, end), (begin, begin + end - cut), (begin + end - cut, end)):
        buffer[low:high] = buffer[low:high][::-1]


def rearrange(text: bytes, first: int, second: int, form: str) -> bytearray:
    """The text with sentinels, cut before bytes ``first`` and ``second``, in the order that ``form`` names."""
    held = bytearray(text)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        held[at:at] = mark
    middle, suffix = first + MARK, second + 2 * MARK
    rotate(np.frombuffer(held, np.uint8), middle if form == PSM else 0, suffix, len(held))
    return held


def restore(output: bytes, form: str) -> bytearray:
    """The text that ``rearrange`` was given."""
    held = bytearray(output)
    begin = held.index(SUFFIX)
    cut = held.index(MIDDLE if form == PSM else PREFIX)
    rotate(np.frombuffer(held, np.uint8), begin, cut, len(held))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = held.index(mark)
        del held[at:at + MARK]
    return held


def _examples(batch: pa.RecordBatch) -> list[pa.Array]:
    """n, form, prefix_chars, middle_chars and output of each text."""
    data, bounds = text_bytes(batch.column("text"))
    # Where each code point begins, and the first one of each text.
    points = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    first = np.searchsorted(points, bounds)
    n = np.diff(first)
    cuts = np.sort(np.stack([batch.column(k).to_numpy() % (n + 1) for k in ("one", "other")]), axis=0)
    low, high = points[first[:-1] + cuts] - bounds[:-1]
    forms, outputs, held = batch.column("form").to_pylist(), [], data.tobytes()
    for i, form in enumerate(forms):
        text = held[bounds[i]:bounds[i + 1]]
        if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
            forms[i] = form = PLAIN
        outputs.append(text if form == PLAIN else bytes(rearrange(text, low[i], high[i], form)))
    plain = np.array([form == PLAIN for form in forms], bool)
    return [pa.array(n), pa.array(forms, pa.string()), pa.array(cuts[0], mask=plain), pa.array(cuts[1] - cuts[0], mask=plain),
            pa.array(outputs, pa.binary()).cast(pa.string())]


def _restored(batch: pa.RecordBatch) -> list[pa.Array]:
    pairs = zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("form").to_pylist())
    return [pa.array([out if form == PLAIN else bytes(restore(out, form)) for out, form in pairs], pa.binary()).cast(pa.string())]


def fill_in_middle(documents: DataFrame, key: int = 1, plain_percent: int = 10, spm_percent: int = 20,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rearrange each text for training a model to fill in its middle.

    Adds n (code points), form, prefix_chars, middle_chars and output, in place of the text and of
    columns with these names.  ``form`` is "psm" (prefix, suffix, middle), "spm" (suffix first) or "plain".
    A plain text stays as it is and has no lengths of parts: that is so for ``plain_percent`` of the rows, for
    empty texts, and for those that already hold a sentinel.  Of the others, ``spm_percent`` are "spm".

    Whole texts are used, cut between code points.  Cuts and form follow from ``key`` and the row's id,
    so reruns agree, and rows with equal ids and texts come back equal.  A null text counts as empty, and a
    null id draws like an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{key}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    form = F.when(draws[2] % 100 >= 100 - plain_percent, PLAIN).when(draws[3] % 100 < spm_percent, SPM).otherwise(PSM)
    added = {"n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "output": "string"}
    return add_to_rows(documents, text_column, added, _examples, drop=(text_column,), one=draws[0], other=draws[1], form=form)


def restore_texts(examples: DataFrame) -> DataFrame:
    """Add ``restored``, the original text, to rows that have the columns form and output."""
    return add_to_rows(examples, "output", {"restored": "string"}, _restored, form=F.col("form"))


def document_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its form, its parts, and digests of output and restored text."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return restore_texts(fill_in_middle(documents)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
