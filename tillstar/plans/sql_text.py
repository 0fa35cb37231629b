"""Check SQL (DuckDB dialect) for the typed sales rows and the star schema.

These texts restate, independently of the DataFrame code, what the parsed
rows, the keys and the fact are; tests run them over the same tables,
registered as views under their table names, and compare results.
"""

from tillstar.functions.parsing import MISSING_TOKENS

_TOKENS = ", ".join("''" if t == "" else f"'{t}'" for t in MISSING_TOKENS)


def token_null_sql(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def decimal_sql(c: str) -> str:
    v = token_null_sql(c)
    return (f"CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN CAST({v} AS DOUBLE) END")


def quantity_sql(c: str) -> str:
    v = token_null_sql(c)
    return (f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+(\\.0+)?') "
            f"THEN CAST(regexp_extract({v}, '^[+-]?[0-9]+') AS BIGINT) END")


def date_sql(c: str) -> str:
    v = token_null_sql(c)
    return (f"COALESCE(CASE WHEN regexp_full_match({v}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({v}, '%m/%d/%Y') AS DATE) END, "
            f"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({v}, '%Y-%m-%d') AS DATE) END)")


def time_sql(c: str) -> str:
    v = token_null_sql(c)
    pat = "'^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$'"
    h = f"CAST(regexp_extract({v}, {pat}, 1) AS INT)"
    m = f"CAST(regexp_extract({v}, {pat}, 2) AS INT)"
    s = f"COALESCE(CAST(NULLIF(regexp_extract({v}, {pat}, 4), '') AS INT), 0)"
    return (f"CASE WHEN regexp_matches({v}, {pat}) AND {h} <= 23 AND {m} <= 59 AND {s} <= 59 "
            f"THEN printf('%02d:%02d:%02d', {h}, {m}, {s}) END")


def parsed_sales_sql(table: str, has: set[str] | None = None, extra: str = "") -> str:
    """SELECT of the typed sales rows of ``table``; absent columns are NULL."""
    def col(c, f):
        return f(c) if has is None or c in has else "NULL"
    cols = [
        f"{col('invoice_id', token_null_sql)} AS invoice_id",
        f"{col('branch', token_null_sql)} AS branch",
        f"{col('city', token_null_sql)} AS city",
        f"{col('customer_type', token_null_sql)} AS customer_type",
        f"{col('gender', token_null_sql)} AS gender",
        f"{col('product_line', token_null_sql)} AS product_line",
        f"{col('unit_price', decimal_sql)} AS unit_price",
        f"{col('quantity', quantity_sql)} AS quantity",
        f"{col('tax_5', decimal_sql)} AS tax_5",
        f"{col('total', decimal_sql)} AS total",
        f"{col('date', date_sql)} AS date",
        f"{col('time', time_sql)} AS time",
        f"{col('payment', token_null_sql)} AS payment",
        f"{col('cogs', decimal_sql)} AS cogs",
        f"{col('gross_margin_percentage', decimal_sql)} AS gross_margin_percentage",
        f"{col('gross_income', decimal_sql)} AS gross_income",
        f"{col('rating', decimal_sql)} AS rating",
    ]
    return (f"SELECT {', '.join(cols)}, source_file, source_line{extra} FROM {table}")


CLEAN_SQL = f"""
WITH p AS ({parsed_sales_sql('pos_transactions')})
SELECT invoice_id, branch, city, customer_type, gender, product_line, unit_price,
       quantity, tax_5, total, date, time, payment, cogs, gross_margin_percentage,
       gross_income, rating,
       CAST(date + CAST(time AS TIME) AS TIMESTAMP) AS datetime,
       source_file, source_line
FROM p"""

def units(x: str) -> str:
    """Exact sum of ``x`` in units of 1e-4, as an integer."""
    return f"CAST(sum(CAST({x} AS DECIMAL(18,4))) * 10000 AS HUGEINT)"


def half_up(s: str, n: str = "1") -> str:
    """``s / n`` (s in 1e-4 units) rounded half away from zero to cents, as double."""
    return (f"(CASE WHEN {n} = 0 OR {s} IS NULL THEN NULL ELSE CAST(sign({s}) * "
            f"((2 * abs({s}) + 100 * ({n})) // (200 * ({n}))) AS DOUBLE) / 100 END)")


def half_even(s: str, n: str = "1") -> str:
    """``s / n`` (s in 1e-4 units) rounded half to even to cents, as double."""
    d = f"(100 * ({n}))"
    q = f"(abs({s}) // {d})"
    r = f"(abs({s}) - {q} * {d})"
    return (f"(CASE WHEN {n} = 0 OR {s} IS NULL THEN NULL ELSE CAST(sign({s}) * "
            f"(CASE WHEN 2 * {r} > {d} THEN {q} + 1 WHEN 2 * {r} = {d} THEN {q} + ({q} % 2) "
            f"ELSE {q} END) AS DOUBLE) / 100 END)")


def unrounded(s: str) -> str:
    """An exact 1e-4-unit sum as a double."""
    return f"(CAST(CAST({s} AS DECIMAL(38,4)) / 10000 AS DOUBLE))"


def mean_up(x: str) -> str:
    return half_up(units(x), f"count({x})")


def sum_up(x: str) -> str:
    return half_up(units(x))


# The star schema as CTEs over ``clean``: dim_product, dim_store, fact.
STAR_CTES = f"""
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY product_line) AS BIGINT) AS product_id, product_line,
    {half_even(units('unit_price'), 'count(unit_price)')} AS unit_price,
    {half_even(units('cogs'), 'count(cogs)')} AS cogs,
    {half_even(units('gross_margin_percentage'), 'count(gross_margin_percentage)')}
      AS gross_margin_percentage
  FROM clean WHERE product_line IS NOT NULL GROUP BY product_line),
dim_store AS (
  SELECT CAST(row_number() OVER (ORDER BY first_pos, branch, city) AS BIGINT) AS store_id,
         branch, city
  FROM (SELECT branch, city, min((source_file, source_line)) AS first_pos
        FROM clean GROUP BY branch, city)),
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY c.source_file, c.source_line) AS BIGINT) AS sales_id,
         CAST(COALESCE(p.product_id, 0) AS BIGINT) AS product_id, s.store_id,
         COALESCE(c.invoice_id, '0') AS invoice_id,
         COALESCE(c.customer_type, '0') AS customer_type,
         COALESCE(c.gender, '0') AS gender,
         COALESCE(c.quantity, 0) AS quantity,
         COALESCE(c.tax_5, 0) AS tax_5,
         COALESCE(c.total, 0) AS total,
         c.date, c.time, c.datetime,
         COALESCE(c.payment, '0') AS payment,
         COALESCE(c.gross_income, 0) AS gross_income,
         COALESCE(c.rating, 0) AS rating
  FROM clean c
  LEFT JOIN dim_product p ON c.product_line = p.product_line
  LEFT JOIN dim_store s ON c.branch IS NOT DISTINCT FROM s.branch
                       AND c.city IS NOT DISTINCT FROM s.city)"""

STAR_SQL_PREFIX = f"WITH clean AS ({CLEAN_SQL}),\n{STAR_CTES}\n"
