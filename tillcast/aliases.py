"""Default header aliases, used when no alias table is supplied."""

from pyspark.sql import DataFrame, SparkSession

# Maps each canonical sales column to common point-of-sale header names. Matching ignores case and separators.
DEFAULT_COLUMN_ALIASES = {
    "transaction_id": (
        "transaction_id",
        "order_id",
        "invoice_id",
        "txn_id",
        "receipt_id",
        "receipt_no",
        "receipt_number",
        "bill_no",
        "bill_number",
        "sale_id",
        "orderid",
        "invoiceid",
    ),
    "customer_id": (
        "customer_id",
        "cust_id",
        "client_id",
        "user_id",
        "member_id",
        "shopper_id",
        "memberid",
        "customerid",
    ),
    "category": (
        "category",
        "product_category",
        "dept",
        "department",
        "prod_cat",
        "item_category",
        "product_line",
    ),
    "product_name": (
        "product_name",
        "prod_name",
        "productname",
        "product_title",
        "item_title",
        "product",
    ),
    "item": ("item", "item_name", "article", "article_name"),
    "brand": ("brand", "brand_name", "manufacturer", "label"),
    "cost_price": (
        "cost_price",
        "costprice",
        "buying_price",
        "price_local",
        "purchase_price",
        "cp",
    ),
    "selling_price": (
        "selling_price",
        "selliing_price",
        "sale_price",
        "sale_price_local",
        "sales_price",
        "sp",
        "mrp",
        "saleprice",
        "sellingprice",
    ),
    "price_per_unit": (
        "price_per_unit",
        "unit_price",
        "unitprice",
        "price_each",
        "each_price",
    ),
    "quantity": (
        "quantity",
        "qty",
        "units",
        "units_sold",
        "no_of_units",
        "item_qty",
        "order_qty",
        "quantity_sold",
    ),
    "total_spent": (
        "total_spent",
        "total_amount",
        "amount",
        "total",
        "sales_amount",
        "revenue",
        "grand_total",
        "net_amount",
        "total_sales",
    ),
    "payment_method": (
        "payment_method",
        "payment_type",
        "payment_mode",
        "pay_method",
        "mode_of_payment",
    ),
    "country": (
        "country",
        "country_name",
        "country_code",
        "nation",
        "nation_name",
        "iso_country",
        "country_iso_code",
        "geo_country",
        "region_country",
    ),
    "location": (
        "location",
        "store",
        "store_name",
        "retailer",
        "branch",
        "branch_name",
        "outlet",
        "shop_location",
    ),
    "region": (
        "region",
        "region_name",
        "sales_region",
        "geographic_region",
        "market_region",
    ),
    "state": (
        "state",
        "state_name",
        "province",
        "province_name",
        "state_code",
        "state_iso_code",
        "admin_region",
        "territory",
    ),
    "city": (
        "city",
        "city_name",
        "town",
        "town_name",
        "municipality",
        "locality",
        "urban_area",
        "metro_city",
        "city_code",
    ),
    "transaction_date": (
        "transaction_date",
        "order_date",
        "date",
        "sale_date",
        "purchase_date",
        "invoice_date",
    ),
    "discount_applied": (
        "discount_applied",
        "discount",
        "has_discount",
        "discount_flag",
        "promo_applied",
        "discount_pct",
        "discount_rate",
    ),
    "gender": ("gender", "customer_gender", "sex", "gender_segment", "gender_category"),
    "channel": (
        "channel",
        "sales_channel",
        "order_channel",
        "platform",
        "purchase_channel",
        "sales_method",
    ),
}


def default_aliases(spark: SparkSession) -> DataFrame:
    """Return the default aliases as a DataFrame of ``alias_id``, ``alias_name`` and ``canonical_name``."""
    pairs = [
        (alias, column)
        for column, aliases in DEFAULT_COLUMN_ALIASES.items()
        for alias in aliases
    ]
    rows = [(alias_id, *pair) for alias_id, pair in enumerate(pairs, start=1)]
    return spark.createDataFrame(
        rows, "alias_id bigint, alias_name string, canonical_name string"
    )
