"""Order keys derived from a sale's natural key (raw time text, store and customer name)."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296
_LIMB = 1_000_000_000
_LIMBS = 9  # nine base-1e9 limbs hold 81 decimal digits, enough for any 256-bit value


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _idiv(a: Column, b: int) -> Column:
    return F.call_function("div", a, F.lit(b))


def hex256_to_decimal(hex_digest: Column | str) -> Column:
    """A 64-character hex digest written as an unsigned decimal integer, computed JVM-side.

    The digest is consumed in eight 32-bit chunks.  The running value is an array of base-1e9
    limbs, least significant first; multiplying by 2^32 and adding a chunk keeps every
    intermediate (limb * 2^32 + carry) inside a signed 64-bit long.
    """
    h = _c(hex_digest)
    chunks = F.transform(
        F.sequence(F.lit(0), F.lit(7)),
        lambda k: F.conv(F.substr(h, k * 8 + 1, F.lit(8)), 16, 10).cast("bigint"),
    )
    empty = F.array().cast("array<bigint>")

    def shift_in(value: Column, chunk: Column) -> Column:
        def carry_step(acc: Column, limb: Column) -> Column:
            t = limb * F.lit(_TWO_POW_32) + acc["carry"]
            return F.struct(_idiv(t, _LIMB).alias("carry"),
                            F.array_append(acc["limbs"], t % F.lit(_LIMB)).alias("limbs"))

        start = F.struct(chunk.alias("carry"), empty.alias("limbs"))
        return F.aggregate(value, start, carry_step, lambda acc: acc["limbs"])

    limbs = F.aggregate(chunks, F.array_repeat(F.lit(0).cast("bigint"), _LIMBS), shift_in)
    text = F.array_join(F.transform(F.reverse(limbs), lambda x: F.lpad(x.cast("string"), 9, "0")), "")
    return F.ltrim(text, F.lit("0"))


def natural_key(timestamp: Column | str, store: Column | str, customer: Column | str) -> Column:
    """The raw texts joined with no separator, as the ten-digit id has always been built."""
    return F.concat(_c(timestamp), _c(store), _c(customer))


def order_id_hash(timestamp, store, customer, digits: int = 10) -> Column:
    """First ``digits`` decimal digits of SHA-256 over the concatenated natural key (UTF-8).

    Ten digits give about 4.4e9 effective values, so different sales can share an id; use
    ``order_id_full`` where ids must never collide.  This single expression suits per-element
    use inside array functions; on a table, :func:`with_order_id` gives the same value faster.
    """
    key = natural_key(timestamp, store, customer)
    return F.when(key.isNotNull(), F.left(hex256_to_decimal(F.sha2(key, 256)), F.lit(digits)))


def with_order_id(df: DataFrame, timestamp: str, store: str, customer: str,
                  out: str = "order_id", digits: int = 10) -> DataFrame:
    """``df`` with ``out`` set to :func:`order_id_hash` of the three columns.

    Python's long integers turn a digest into decimal digits many times faster than the column expression, which has to
    carry them through arrays.
    """
    # Nested, so the function travels to the Python workers by value.
    @F.arrow_udf("string")
    def leading_digits(digests: pa.Array) -> pa.Array:
        return pa.array([None if d is None else str(int(d, 16))[:digits] for d in digests.to_pylist()], pa.string())

    return df.withColumn(out, leading_digits(F.sha2(natural_key(timestamp, store, customer), 256)))


def order_id_full(timestamp, store, customer, salt: str = "") -> Column:
    """Whole SHA-256 hex digest of the natural key, optionally salted.

    Two sales get equal ids exactly when all three texts are equal: each text is preceded by its
    length, which keeps ("ab", "c") and ("a", "bc") apart whatever characters they hold.
    """
    parts = [_c(x) for x in (timestamp, store, customer)]
    if salt:
        parts = [F.lit(salt)] + parts
    sized = [F.coalesce(F.concat(F.length(p), F.lit(":"), p), F.lit("-")) for p in parts]
    return F.sha2(F.concat(*sized), 256)
