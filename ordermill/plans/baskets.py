"""Basket jobs over ``basket_lines`` and the attribute catalog, each taking ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.exact_sql import trim_white_space
from ordermill.operators import baskets, catalog, cross_selling
from ordermill.operators.sequences import dealt, materialize
from ordermill.plans.order_loads import CLEAN_ARCHIVE_SQL, clean_archive
from ordermill.sources.store import TableStore
from ordermill.sources.tables import read_table


def order_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.order_weights(
        read_table(spark, base_dir, "basket_lines"), read_table(spark, base_dir, "attr_values"),
        read_table(spark, base_dir, "attributes"),
    )


def heavy_order_users(spark: SparkSession, base_dir: str, threshold: float = 10) -> DataFrame:
    return baskets.heavy_order_users(order_weights(spark, base_dir), clean_archive(spark, base_dir).clean, threshold)


def basket_value_check(spark: SparkSession, base_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Clean archive orders whose price disagrees with their basket lines."""
    return baskets.basket_value_check(read_table(spark, base_dir, "basket_lines"), clean_archive(spark, base_dir).clean,
                                      tolerance)


def basket_integrity(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.basket_integrity(
        read_table(spark, base_dir, "basket_lines"), read_table(spark, base_dir, "attr_values"),
        read_table(spark, base_dir, "order_archive"),
    )


def also_bought(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """For every product, those most often bought in the same order."""
    return cross_selling.also_bought(read_table(spark, base_dir, "basket_lines"), top)


def recommend_products(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """Products that each buyer of the clean archive has not bought but that go with what they have."""
    orders, lines = clean_archive(spark, base_dir).clean, read_table(spark, base_dir, "basket_lines")
    owned = lines.where("q > 0").select("id_o", "id_prod").join(orders.select("id_o", "user_id"), "id_o").select("user_id", "id_prod")
    bought = materialize(dealt(owned, "user_id", "id_prod").distinct())
    return cross_selling.recommendations(bought, also_bought(spark, base_dir), top)


def build_product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per product, written; unusable and conflicting values are set aside with the reason."""
    values, store = read_table(spark, base_dir, "attr_values"), TableStore(spark)
    typed = catalog.typed_values(values, read_table(spark, base_dir, "attributes"))
    store.publish(catalog.set_aside(typed), "catalog_values_set_aside")
    return store.publish_and_read(catalog.product_catalog(typed, values), "product_catalog")


def weight_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.weight_value_profile(read_table(spark, base_dir, "attr_values"), read_table(spark, base_dir, "attributes"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw extracts registered as views under their names).
# ---------------------------------------------------------------------------
_WEIGHT_ROWS = trim_white_space(r"""
SELECT id_prod, CAST(trim(value) AS DECIMAL(24,6)) AS kg FROM attr_values
WHERE id_prop IN (SELECT id_prop FROM attributes WHERE name = 'weight')
  AND regexp_full_match(trim(value), '[0-9]+(\.[0-9]+)?')
""")

ORDER_WEIGHTS_SQL = f"""
SELECT l.id_o, CAST(sum(w.kg * l.q) AS DOUBLE) AS weight
FROM basket_lines l JOIN ({_WEIGHT_ROWS}) w USING (id_prod)
WHERE l.q IS NOT NULL GROUP BY l.id_o
"""

HEAVY_ORDER_USERS_SQL = f"""
WITH clean AS ({CLEAN_ARCHIVE_SQL})
SELECT c.user_id, count(*) AS n_heavy_orders
FROM clean c JOIN ({ORDER_WEIGHTS_SQL}) w USING (id_o) WHERE w.weight >= 10 GROUP BY 1
"""

BASKET_INTEGRITY_SQL = """
SELECT * FROM (VALUES
  ('q_null', (SELECT count(*) FROM basket_lines WHERE q IS NULL)),
  ('q_not_positive', (SELECT count(*) FROM basket_lines WHERE q <= 0)),
  ('q_over_99', (SELECT count(*) FROM basket_lines WHERE q > 99)),
  ('price_null', (SELECT count(*) FROM basket_lines WHERE price_for_one IS NULL)),
  ('unknown_product', (SELECT count(*) FROM basket_lines WHERE id_prod NOT IN (SELECT id_prod FROM attr_values))),
  ('unknown_order', (SELECT count(*) FROM basket_lines WHERE id_o NOT IN (SELECT id_o FROM order_archive))),
  ('repeated_line', (SELECT count(*) FROM basket_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM basket_lines)))
) v(check_name, n_rows)
"""

WEIGHT_VALUE_PROFILE_SQL = trim_white_space(r"""
SELECT kind, count(*) AS n_rows, count(DISTINCT id_prod) AS n_products FROM (
  SELECT id_prod, CASE WHEN value IS NULL THEN 'null'
                       WHEN trim(value) = '' THEN 'blank'
                       WHEN regexp_full_match(trim(value), '[0-9]*\.?[0-9]*') AND regexp_matches(trim(value), '[0-9]') THEN 'number'
                       WHEN regexp_full_match(trim(value), '[0-9]*,[0-9]*') AND regexp_matches(trim(value), '[0-9]') THEN 'comma'
                       WHEN regexp_full_match(trim(value), '[0-9]+([.,][0-9]+)? \pL+') THEN 'unit'
                       ELSE 'other' END AS kind
  FROM attr_values WHERE id_prop IN (SELECT id_prop FROM attributes WHERE name = 'weight')
) GROUP BY kind
""")

BASKET_VALUE_CHECK_SQL = f"""
WITH clean AS ({CLEAN_ARCHIVE_SQL}),
t AS (SELECT id_o, sum(q * CAST(price_for_one AS DECIMAL(18,2))) AS basket_total FROM basket_lines
      WHERE q IS NOT NULL AND price_for_one IS NOT NULL GROUP BY id_o)
SELECT c.id_o, c.user_id, c.price, t.basket_total, c.price - t.basket_total AS difference
FROM clean c JOIN t USING (id_o) WHERE abs(c.price - t.basket_total) > 0.01
"""

ALSO_BOUGHT_SQL = """
WITH b AS (SELECT DISTINCT id_o, id_prod FROM basket_lines WHERE q > 0),
n AS (SELECT id_prod, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.id_prod, y.id_prod AS other, count(*) AS n_orders FROM b x JOIN b y USING (id_o) WHERE x.id_prod <> y.id_prod GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY id_prod ORDER BY n_orders DESC, other) AS position FROM p)
SELECT r.id_prod, r.position, r.other AS other_id_prod, r.n_orders, r.n_orders / a.n AS share,
       (r.n_orders / a.n) / (o.n / (SELECT count(DISTINCT id_o) FROM b)) AS lift
FROM r JOIN n a ON a.id_prod = r.id_prod JOIN n o ON o.id_prod = r.other WHERE r.position <= 10
"""

RECOMMEND_PRODUCTS_SQL = f"""
WITH clean AS ({CLEAN_ARCHIVE_SQL}), together AS ({ALSO_BOUGHT_SQL}),
b AS (SELECT DISTINCT user_id, id_prod FROM basket_lines JOIN clean USING (id_o) WHERE q > 0),
s AS (SELECT user_id, other_id_prod AS id_prod, round(sum(CAST(share AS DECIMAL(28,18))), 9) AS score FROM b JOIN together USING (id_prod) GROUP BY 1, 2)
SELECT user_id, position, id_prod, CAST(score AS DOUBLE) AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, id_prod) AS position
  FROM s ANTI JOIN b USING (user_id, id_prod)) WHERE position <= 10
"""

_CATALOG_NUMBERS = [("weight", "kg"), ("length", "cm"), ("volume", "l")]
_CATALOG_COLUMNS = [f"{n}_{u}" for n, u in _CATALOG_NUMBERS] + ["colour", "material", "origin"]
BUILD_PRODUCT_CATALOG_SQL = trim_white_space(f"""
WITH t AS (SELECT id_prod, name, lower(trim(value)) AS v FROM attr_values LEFT JOIN attributes USING (id_prop)),
u AS (SELECT id_prod, {", ".join(
    f"CASE WHEN name = '{n}' AND regexp_full_match(v, '[0-9]+([.,][0-9]+)?([[:space:]]+{u})?') "
    f"THEN CAST(replace(regexp_extract(v, '^[0-9.,]+'), ',', '.') AS DOUBLE) END AS {n}_{u}" for n, u in _CATALOG_NUMBERS)},
  {", ".join(f"CASE WHEN name = '{n}' AND v NOT IN ('', 'n/a') THEN v END AS {n}" for n in _CATALOG_COLUMNS[3:])} FROM t)
SELECT id_prod, {", ".join(f"CASE WHEN count(DISTINCT {c}) = 1 THEN min({c}) END AS {c}" for c in _CATALOG_COLUMNS)},
       {" + ".join(f"CAST(count(DISTINCT {c}) > 1 AS INTEGER)" for c in _CATALOG_COLUMNS)} AS n_conflicts
FROM u GROUP BY id_prod
""")
