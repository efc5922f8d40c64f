"""One typed row per product from an attribute catalog that holds every value as text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import trimmed

#: Attributes that are numbers, with their unit, and attributes that are words.
UNITS = {"weight": "kg", "length": "cm", "volume": "l"}
WORDS = ["colour", "material", "origin"]


def typed_values(values: DataFrame, attributes: DataFrame) -> DataFrame:
    """Rows of ``values`` with their attribute's ``name``, and ``number`` or ``word``, both NULL where the value is unusable."""
    text = F.lower(trimmed("value"))
    number = F.lit(None).cast("double")
    for name, unit in UNITS.items():
        plain = F.regexp_extract(text, rf"^([0-9]+([.,][0-9]+)?)(\s+{unit})?\z", 1)
        number = F.when(F.col("name") == name, F.replace(plain, F.lit(","), F.lit(".")).try_cast("double")).otherwise(number)
    word = F.when(F.col("name").isin(WORDS) & ~text.isin("", "n/a"), text)
    known = attributes.where(F.col("name").isin(*UNITS, *WORDS))
    return values.join(known, "id_prop").withColumns({"number": number, "word": word})


def product_catalog(typed: DataFrame, products: DataFrame) -> DataFrame:
    """One row per ``id_prod`` of ``products``: a column per attribute, NULL where its usable values disagree, and how many do.

    Values agree if the smallest is the largest, so a product's rows are combined map-side, however many there are.
    """
    ends = []
    for name in (*UNITS, *WORDS):
        value = F.when(F.col("name") == name, F.col("number" if name in UNITS else "word"))
        ends += [F.min(value).alias(name), F.max(value).alias(f"{name}_max")]
    found = products.select("id_prod").distinct().join(typed.groupBy("id_prod").agg(*ends), "id_prod", "left")
    agreed = lambda name: F.when(F.col(name) == F.col(f"{name}_max"), F.col(name))
    conflicts = sum((F.coalesce((F.col(n) != F.col(f"{n}_max")).cast("int"), F.lit(0)) for n in (*UNITS, *WORDS)), F.lit(0))
    return found.select("id_prod", *[agreed(n).alias(f"{n}_{unit}") for n, unit in UNITS.items()], *[agreed(n).alias(n) for n in WORDS],
                        conflicts.cast("int").alias("n_conflicts"))


def set_aside(typed: DataFrame) -> DataFrame:
    """Values that the catalog leaves out, with the reason: ``unusable``, or in ``conflict`` with another of the same product."""
    usable = typed.where("number is not null or word is not null")
    disputed = usable.groupBy("id_prod", "id_prop").agg(
        ((F.min("number") < F.max("number")) | (F.min("word") < F.max("word"))).alias("bad")).where("bad").drop("bad")
    columns = ["id_pv", "id_prod", "id_prop", "value"]
    unusable = typed.where("number is null and word is null").select(*columns, F.lit("unusable").alias("reason"))
    return unusable.unionByName(usable.join(disputed, ["id_prod", "id_prop"]).select(*columns, F.lit("conflict").alias("reason")))
