"""SQL fragments shared by the ``*_SQL`` statements in this package."""

KEY_COLUMNS_SQL = "municipality_code, municipality, subgroup, period"
BUSINESS_COLUMNS_SQL = (
    "municipality, municipality_code, state, region, subgroup, period, quantity, amount"
)

TOTAL_QUANTITY = "coalesce(sum(quantity), 0)::BIGINT AS total_quantity"
TOTALS = f"{TOTAL_QUANTITY}, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount"

# Mean of ``value``, rounded half up to the nearest cent.
ROUNDED_MEAN = "(((sum(value) * 200)::HUGEINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(28,2) AS mean"

MONTHS = """(
    SELECT strftime(month, '%Y-%m') AS period, month
    FROM generate_series(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) AS t(month))"""

ALL_MONTHS = """(
    SELECT DISTINCT period, make_date(period[1:4]::INT, period[6:7]::INT, 1) AS month
    FROM facts WHERE regexp_full_match(period, '[0-9]{4}-(0[1-9]|1[0-2])'))"""

POPULATIONS = """(
    SELECT municipality_code, estimate_year,
           last(population ORDER BY published_on, population) AS population
    FROM populations WHERE population > 0 GROUP BY ALL)"""

# One row per positive value. Includes whole cents, as quartiles of integers are exact as doubles.
POSITIVE_VALUES = """(
    SELECT *, value::DOUBLE AS x, (value * 100)::DOUBLE AS cents
    FROM (SELECT *, 'quantity' AS measure, quantity::DECIMAL(28,2) AS value FROM facts
          UNION ALL SELECT *, 'amount', amount FROM facts)
    WHERE value > 0)"""

REPORTED_VALUES = """(
    SELECT *, (CASE measure WHEN 'quantity' THEN quantity WHEN 'amount' THEN amount END)
                  ::DECIMAL(28,2) AS value
    FROM half_rows WHERE value IS NOT NULL)"""


def merged_sql(source: str, order_by: str, merge_key: str = KEY_COLUMNS_SQL) -> str:
    """Build SQL that keeps each key's first row, filling zeros from the first positive value."""

    def fill_measure_sql(measure: str) -> str:
        first_positive = f"first_value(CASE WHEN {measure} > 0 THEN {measure} END IGNORE NULLS) OVER arrival"
        return f"coalesce(nullif({measure}, 0), {first_positive}, 0) AS {measure}"

    return f"""
    SELECT * REPLACE ({fill_measure_sql("quantity")}, {fill_measure_sql("amount")}) FROM {source}
    WINDOW arrival AS (PARTITION BY {merge_key} ORDER BY {order_by}
                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    QUALIFY row_number() OVER arrival = 1
    """
