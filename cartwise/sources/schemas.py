"""Declared schemas of the six raw input tables.

Reading with a declared schema keeps types stable whatever the files hold:
money is DECIMAL(18,2) so sums do not depend on partitioning, day numbers are
INT and identifiers BIGINT. Landing times carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _fields(*pairs: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


BASKET_LINES = _fields(
    ("household_key", T.LongType()),
    ("basket_id", T.LongType()),
    ("day", T.IntegerType()),
    ("product_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("sales_value", MONEY),
    ("store_id", T.LongType()),
    ("retail_disc", MONEY),
    ("trans_time", T.IntegerType()),
    ("week_no", T.IntegerType()),
    ("coupon_disc", MONEY),
    ("coupon_match_disc", MONEY),
    ("loaded_at", T.TimestampNTZType()),
)

DEMOGRAPHICS = _fields(
    ("household_key", T.LongType()),
    ("age_desc", T.StringType()),
    ("marital_status_code", T.StringType()),
    ("income_desc", T.StringType()),
    ("homeowner_desc", T.StringType()),
    ("hh_comp_desc", T.StringType()),
    ("household_size_desc", T.StringType()),
    ("kid_category_desc", T.StringType()),
    ("loaded_at", T.TimestampNTZType()),
)

ASSIGNMENTS = _fields(
    ("household_key", T.LongType()),
    ("campaign", T.IntegerType()),
    ("description", T.StringType()),
)

CAMPAIGNS = _fields(
    ("campaign", T.IntegerType()),
    ("description", T.StringType()),
    ("start_day", T.IntegerType()),
    ("end_day", T.IntegerType()),
)

REDEMPTIONS = _fields(
    ("household_key", T.LongType()),
    ("day", T.IntegerType()),
    ("coupon_upc", T.LongType()),
    ("campaign", T.IntegerType()),
)

PRODUCTS = _fields(
    ("product_id", T.LongType()),
    ("manufacturer", T.LongType()),
    ("department", T.StringType()),
    ("brand", T.StringType()),
    ("commodity_desc", T.StringType()),
    ("sub_commodity_desc", T.StringType()),
    ("curr_size_of_product", T.StringType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "basket_lines": BASKET_LINES,
    "demographics": DEMOGRAPHICS,
    "assignments": ASSIGNMENTS,
    "campaigns": CAMPAIGNS,
    "redemptions": REDEMPTIONS,
    "products": PRODUCTS,
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Tables that only some jobs need.
OPTIONAL_SCHEMAS: dict[str, T.StructType] = {
    "campaign_contacts": _fields(
        ("household_key", T.LongType()),
        ("campaign", T.IntegerType()),
        ("contact_day", T.IntegerType()),
        ("held_out", T.BooleanType()),
    ),
    "coupons": _fields(
        ("coupon_upc", T.LongType()),
        ("campaign", T.IntegerType()),
        ("face_value", MONEY),
    ),
    "coupon_products": _fields(
        ("entry_id", T.LongType()),
        ("coupon_upc", T.LongType()),
        ("product_id", T.LongType()),
    ),
}
