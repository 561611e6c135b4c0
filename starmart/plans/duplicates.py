"""Finding people who are registered more than once under slightly different names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.components import connected_components
from starmart.sources.tables import materialize

#: A character that is white space in Unicode.
SPACE = r"\p{IsWhite_Space}"


def duplicate_customers(records: DataFrame) -> DataFrame:
    """Records of people who have two or more: (customer_id, registration, person_id, records).

    `records` has customer_id, registration, customer_first_name,
    customer_last_name and customer_postal_code.  Two match if their postal
    codes are equal and their names, without case and white space, differ by
    one character inserted, removed or replaced at most.  Chains of matches
    are one person, named by the smallest customer_id.  A record with a blank
    name or postal code matches none.

    No two names are compared.  Each name is filed under what is left of it
    without its first character, its second, and so on.  Names that are left
    with the same text at the same place differ in that character only, and a
    name that equals what is left of another lacks one of its characters.  So
    work grows with the length of the names, however many share a postal code.
    """
    name = F.lower(F.concat(*(F.coalesce(c, F.lit("")) for c in
                              ("customer_first_name", "customer_last_name"))))
    named = materialize(records.select(
        "customer_id", "registration",
        F.regexp_replace("customer_postal_code", f"^{SPACE}+|{SPACE}+$", "").alias("code"),
        F.regexp_replace(name, SPACE, "").alias("name")).where("code != '' AND name != ''"))
    # a node is a name in a postal code, known by the first of its records
    nodes = materialize(named.groupBy("code", "name").agg(
        F.min(F.struct("customer_id", "registration")).alias("node"), F.count("*").alias("n")))
    shortened = (nodes.select("code", "name", "node",
                              F.explode(F.sequence(F.lit(1), F.length("name"))).alias("place"))
                 .withColumn("left", F.expr(
                     "concat(substr(name, 1, place - 1), substr(name, place + 1))")))
    # at most one name for each character that can stand at the place
    replaced = (shortened.groupBy("code", "place", "left")
                .agg(F.collect_list("node").alias("same")).where(F.size("same") > 1)
                .select(F.array_min("same").alias("a"), F.explode("same").alias("b")))
    removed = (shortened.select("code", F.col("left").alias("name"), F.col("node").alias("a"))
               .join(nodes.select("code", "name", F.col("node").alias("b")), ["code", "name"])
               .select("a", "b"))
    people = connected_components(materialize(replaced.unionByName(removed).where("a != b")))
    persons = nodes.join(people, "node", "left").select(
        "code", "name", "n", F.coalesce("component", "node").alias("person"))
    counts = persons.groupBy("person").agg(F.sum("n").alias("records")).where("records > 1")
    found = materialize(persons.join(counts, "person").select("code", "name", "person", "records"))
    return named.join(found, ["code", "name"]).select(
        "customer_id", "registration", F.col("person.customer_id").alias("person_id"), "records")
