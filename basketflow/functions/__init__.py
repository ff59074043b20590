"""Column expressions shared by batch and streaming jobs."""

from basketflow.functions.text import MISSING_TOKENS, is_present, title_case, split_basket
from basketflow.functions.items import item_name, item_price, anchored_name, anchored_price
from basketflow.functions.keys import order_id_hash, order_id_full, natural_key
from basketflow.functions.times import parse_sale_time, format_clean_time, utc_date

__all__ = [
    "MISSING_TOKENS", "is_present", "title_case", "split_basket",
    "item_name", "item_price", "anchored_name", "anchored_price",
    "order_id_hash", "order_id_full", "natural_key",
    "parse_sale_time", "format_clean_time", "utc_date",
]
