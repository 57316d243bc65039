"""Column expressions: parsing, calendar, value mappings and seeded draws."""
from salesmart.functions.codes import (ACTIVITY_TIER_BOUNDS, DEFAULT_SALES_REGION,
                                       ORDERS_PER_CATEGORY, PROVINCE_SALES_REGIONS, SALES_REGIONS,
                                       bucketize, quota_of, recode, sales_region_of)
from salesmart.functions.draws import hash_draw, uniform01, uniform_index, uniform_int
from salesmart.functions.parsing import (MONEY, MONEY_SUM, SALES_FIELDS, all_present,
                                         parse_comma_price, parse_digits, parse_int, parse_long,
                                         parse_money, parse_timestamp)

__all__ = [
    "ACTIVITY_TIER_BOUNDS", "DEFAULT_SALES_REGION", "MONEY", "MONEY_SUM", "ORDERS_PER_CATEGORY",
    "PROVINCE_SALES_REGIONS", "SALES_FIELDS", "SALES_REGIONS", "all_present",
    "bucketize", "hash_draw",
    "parse_comma_price", "parse_digits", "parse_int", "parse_long", "parse_money",
    "parse_timestamp", "quota_of", "recode", "sales_region_of", "uniform01", "uniform_index",
    "uniform_int",
]
