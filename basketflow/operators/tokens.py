"""Anonymous order tokens and the anonymous variant of the transform.

A token is six characters from a 57-letter alphabet without look-alike characters.  Sales are
numbered 0, 1, 2, ... in (file, line) order, and each number is sent through a keyed Feistel
permutation of the 57^6 possible tokens: distinct numbers give distinct tokens, the key is drawn
once per run, and a recomputed task (a retry after a lost executor) yields the same tokens.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.functions.items import item_name, item_price
from basketflow.functions.text import split_basket, title_case
from basketflow.operators.sequence import with_sequence
from basketflow.operators.transform import all_present
from basketflow.session import materialize

# Token characters: digits 2-9, upper case without I and O, lower case without l.
TOKEN_ALPHABET = "23456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
TOKEN_LENGTH = 6
_BASE = len(TOKEN_ALPHABET)
_HALF = _BASE ** (TOKEN_LENGTH // 2)   # the permutation works on two halves of 3 characters
_ROUNDS = 4

ANON_REQUIRED = ("timestamp", "store", "basket_items", "total_price", "cash_or_card")


def permute(x: Column, key: int) -> Column:
    """A keyed bijection of [0, 57^6) (balanced Feistel network with modular addition)."""
    left = F.floor(x / _HALF).cast("bigint")
    right = F.pmod(x, F.lit(_HALF)).cast("bigint")
    for r in range(_ROUNDS):
        mixed = F.pmod(F.xxhash64(F.lit(key), F.lit(r), right), F.lit(_HALF))
        left, right = right, F.pmod(left + mixed, F.lit(_HALF)).cast("bigint")
    return left * F.lit(_HALF) + right


def encode(y: Column) -> Column:
    """Six base-57 digits of ``y`` written with the token alphabet."""
    chars = [F.substring(F.lit(TOKEN_ALPHABET),
                         (F.pmod(F.floor(y / F.lit(_BASE ** k)), F.lit(_BASE)) + 1).cast("int"), 1)
             for k in reversed(range(TOKEN_LENGTH))]
    return F.concat(*chars)


def with_tokens(sales: DataFrame, key: int | None = None) -> DataFrame:
    """Add ``order_token`` to distinct sales keyed by (source_file, line_no)."""
    key = secrets.randbits(62) if key is None else key
    numbered = with_sequence(sales, ["source_file", "line_no"], "_n", start=0)
    return numbered.withColumn("order_token", encode(permute(F.col("_n"), key))).drop("_n")


def anonymous_sales(raw: DataFrame, key: int | None = None) -> DataFrame:
    """Kept sales without name or card number, each with its token.

    Name and card go before anything is judged; the payment type is then required.
    """
    kept = raw.drop("customer_name", "card_number").filter(all_present(ANON_REQUIRED))
    return with_tokens(kept, key)


def basket_pieces(sales: DataFrame) -> DataFrame:
    """One row per basket piece, with its position, name and price."""
    piece = F.posexplode(split_basket("basket_items")).alias("pos", "item")
    return sales.select("*", piece).select("*", item_name("item").alias("product_name"), item_price("item").alias("price"))


def transform_sales_anonymous(raw: DataFrame, key: int | None = None) -> DataFrame:
    """Anonymous item rows: raw times and texts, the token as order id, whole files or nothing."""
    sales = anonymous_sales(raw.drop("landed_at"), key).withColumn("basket_items", title_case("basket_items"))
    # Stored first, so Spark knows how few the rejected files are, and takes their sales out before it parses and without
    # shuffling the others.
    rejected = materialize(basket_pieces(sales).filter("product_name is null or price is null").select("source_file").distinct(),
                           "rejected-files")
    return basket_pieces(sales.join(rejected, "source_file", "left_anti")).select(
        "source_file", "line_no", (F.col("pos") + 1).alias("item_pos"), "order_token", "timestamp", "store", "basket_items",
        "total_price", "cash_or_card", "item", "product_name", "price")
