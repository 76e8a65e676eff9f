"""Keys and schemas shared by all modules."""

LISTING_KEY = ["platform", "item_id"]
SNAPSHOT_KEY = ["date", "platform"]
OBSERVATION_KEY = ["date", "platform", "item_id"]
RUN_KEY = ["collector_id", "run_date", "platform"]

# The listing key for windows and aggregations. Spark sorts fastest with a high-cardinality column first.
ITEM_FIRST_KEY = ["item_id", "platform"]

UNBRANDED = "Unbranded"

# The platform-independent snapshot schema, in the column order of the CSV exchange format.
SNAPSHOT_TYPES = {
    "date": "date",
    "platform": "string",
    "item_id": "string",
    "sku_id": "string",
    "product_name": "string",
    "brand_name": "string",
    "brand_raw": "string",
    "seller_name": "string",
    "seller_id": "string",
    "category": "string",
    "subcategory": "string",
    "platform_category_ids": "array<string>",
    "retail_price": "double",
    "promo_price": "double",
    "discount_pct": "double",
    "currency": "string",
    "units_sold": "bigint",
    "units_sold_raw": "string",
    "rating": "double",
    "review_count": "bigint",
    "in_stock": "boolean",
    "is_sponsored": "boolean",
    "location": "string",
    "url": "string",
    "query_bucket": "array<string>",
    "collected_at": "timestamp_ntz",
}
SNAPSHOT_COLUMNS = list(SNAPSHOT_TYPES)

# Delimiters used when the two array columns are serialized as strings.
LIST_SEPARATORS = {"platform_category_ids": "|", "query_bucket": ","}

# History columns derived by comparing a snapshot row with the listing's previous observation.
COMPARISON_COLUMNS = [
    "prev_date",
    "prev_promo",
    "prev_retail",
    "prev_discount_pct",
    "promo_change",
    "promo_change_pct",
    "discount_pct_change",
    "units_sold_delta",
    "prev_sku_id",
    "variant_changed",
]
HISTORY_COLUMNS = SNAPSHOT_COLUMNS + COMPARISON_COLUMNS

# The columns of the published change log.
CHANGE_COLUMNS = [
    "date",
    "prev_date",
    "platform",
    "item_id",
    "product_name",
    "brand_name",
    "seller_name",
    "subcategory",
    "prev_retail",
    "retail_price",
    "prev_promo",
    "promo_price",
    "promo_change",
    "promo_change_pct",
    "prev_discount_pct",
    "discount_pct",
    "discount_pct_change",
    "units_sold_delta",
    "status",
    "promo_event",
    "variant_changed",
    "prev_sku_id",
    "sku_id",
    "url",
]
