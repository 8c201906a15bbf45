"""Customer identity resolution: members linked by shared email or phone form one person.

Also what follows from it: a person's value, their master record, and names that are
misspellings of each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.components import connected_components, link_by_shared_value
from tillstar.operators.edits import one_edit_apart
from tillstar.plans.analytics import money_sum
from tillstar.schema import CUSTOMER_ATTRS, POS
from tillstar.session import materialize

# What cleaning fills in for a missing value. A name typed as "unknown" is cleaned to "Unknown".
FILLED_NAME = "unknown"
FILLED_TIER = "Bronze"


def customer_identity_resolution(customers: DataFrame) -> DataFrame:
    """Per customer member: its person id (smallest member id of its group) and the group size."""
    members = customers.select("customer_id", "customer_email", "customer_phone")
    edges = link_by_shared_value(members, "customer_id", "customer_email").unionByName(
        link_by_shared_value(members, "customer_id", "customer_phone")
    )
    persons = connected_components(members, edges, "customer_id").withColumnRenamed("component", "person_id")
    sizes = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("group_size"))
    return persons.join(sizes, "person_id").select("customer_id", "person_id", "group_size")


def customer_lifetime_value(sales: DataFrame, customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Purchases and net spend per person, over all customer members that belong to the person.

    A basket split between two members of a person counts once.
    """
    persons = customer_identity_resolution(customers)
    lines = sales.select("customer_id", "transaction_id", "line_amount").join(persons, "customer_id")
    return lines.join(transactions.select("transaction_id", "transaction_date"), "transaction_id").groupBy("person_id").agg(
        F.max("group_size").alias("n_members"),
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"),
        F.count_distinct("transaction_id").alias("n_transactions"),
        F.count(F.lit(1)).alias("n_lines"),
        money_sum("line_amount", zero_when_empty=True).alias("net_spend"),
    )


def customer_master_records(lines: DataFrame, staged: DataFrame, sales: DataFrame, customers: DataFrame) -> DataFrame:
    """One record per person, each attribute with its latest known value on any of the person's lines.

    ``lines`` are the keyed cleaned lines, ``staged`` the same lines before cleaning: they
    tell a delivered tier from the one that cleaning fills in. Undated lines count as
    earliest, and of equal dates the greatest ``sale_id`` is latest. Lines of a
    member differ only in their time and in whether the tier was given, so the latest of
    each kind stands for all. Aggregates combine before the shuffle, so a person with very
    many lines, such as the walk-in customer, doesn't gather in one task.
    """
    persons = customer_identity_resolution(customers)
    given = staged.select(POS, F.col("customer_loyalty_tier").isNotNull().alias("_tier_given"))
    latest_lines = (
        lines.select("sale_id", POS, "transaction_date")
        .join(given, POS)
        .join(sales.select("sale_id", "customer_id"), "sale_id")
        .groupBy("customer_id", "_tier_given")
        .agg(F.max(F.struct("transaction_date", "sale_id")).alias("_latest"))
    )
    rows = latest_lines.join(customers.select("customer_id", *CUSTOMER_ATTRS), "customer_id").join(persons, "customer_id")
    latest = F.col("_latest")
    filled = {"customer_first_name": FILLED_NAME, "customer_last_name": FILLED_NAME, "customer_loyalty_tier": FILLED_TIER}

    def settled(c: str):
        known = F.col(c).isNotNull() if c == "customer_since" else F.trim(c) != ""
        if c == "customer_loyalty_tier":
            known = known & F.col("_tier_given")
        elif c in filled:
            known = known & (F.col(c) != filled[c])
        value = F.max_by(c, F.when(known, latest))
        return F.coalesce(value, F.lit(filled[c])).alias(c) if c in filled else value.alias(c)

    return rows.groupBy("person_id").agg(F.max("group_size").alias("n_members"), *(settled(c) for c in CUSTOMER_ATTRS))


def misspelt_customer_names(customers: DataFrame) -> DataFrame:
    """Customer names one typing error apart, with the persons who have them.

    ``same_person`` tells that a shared email or phone confirms the error: some person has
    members of both names.
    """
    first, last = F.col("customer_first_name"), F.col("customer_last_name")
    usable = (F.trim(first) != "") & (F.trim(last) != "") & (first != FILLED_NAME) & (last != FILLED_NAME)
    members = customers.where(usable).select("customer_id", F.lower(F.concat_ws(" ", first, last)).alias("name"))
    holders = materialize(members.join(customer_identity_resolution(customers), "customer_id").select("name", "person_id").distinct())
    persons = holders.groupBy("name").agg(F.count(F.lit(1)).alias("persons"))
    pairs = materialize(one_edit_apart(persons, "name").select(F.col("text_a").alias("name_a"), F.col("text_b").alias("name_b")))
    side = lambda s: holders.select(F.col("name").alias(f"name_{s}"), "person_id")
    shared = pairs.join(side("a"), "name_a").join(side("b"), ["name_b", "person_id"], "left_semi").select("name_a", "name_b").distinct()
    for s in ("a", "b"):
        pairs = pairs.join(persons.select(F.col("name").alias(f"name_{s}"), F.col("persons").alias(f"persons_{s}")), f"name_{s}")
    marked = pairs.join(shared.withColumn("_same", F.lit(True)), ["name_a", "name_b"], "left")
    return marked.select("name_a", "name_b", "persons_a", "persons_b", F.coalesce("_same", F.lit(False)).alias("same_person"))
