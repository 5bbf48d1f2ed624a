"""Schema definitions as Spark DDL strings. Every column is nullable."""

# Invoice line columns, in source file order.
LINE_COLUMNS = (
    "invoice",
    "stockcode",
    "description",
    "quantity",
    "invoicedate",
    "price",
    "customer_id",
    "country",
)

_LINE = (
    "invoice string, stockcode string, description string, quantity bigint, invoicedate string, "
    "price double, customer_id double, country string"
)

RAW_LINES = f"{_LINE}, loaded_at timestamp_ntz"

WORKBOOK_LINES = f"file_name string, sheet string, sheet_row int, {_LINE}"

CLEAN_LINES = (
    "invoice string, stockcode string, description string, quantity bigint, "
    "invoice_date timestamp_ntz, price double, customer_id double, country string, "
    "loaded_at timestamp_ntz, total_revenue double"
)

REVISIONS = f"{RAW_LINES}, revision int, line_no int, voided boolean"

WORKBOOK_ARCHIVE = "file_name string, content binary"

CARTS = "cart_id bigint, customer_id double, updated_at timestamp_ntz, products array<string>"

RULE_TEXT = "antecedents string, consequents string, support string, confidence string, lift string"

SEGMENTS = (
    "customer_id string, recency_days bigint, frequency bigint, monetary double, "
    "r_score int, f_score int, m_score int, segment string"
)

QUARTERLY_ITEMSETS_SCHEMA = (
    "load_quarter date, items array<string>, baskets bigint, support double"
)

STAGE_COUNTS_SCHEMA = "stage string, row_count bigint"


def column_names(schema: str) -> list[str]:
    """Return the column names from one of the DDL strings in this module."""
    return [field.split()[0] for field in schema.split(", ")]
