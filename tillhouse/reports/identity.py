"""Identity resolution: clustering the customer ids that belong to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum, revenue
from tillhouse.functions.text import ascii_lower
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup_join
from tillhouse.runtime import materialize


def _match_keys() -> Column:
    """Return an array of normalized match keys: the email address, and the full name with birth date."""
    email, first_name, last_name = (
        ascii_lower(F.trim(name)) for name in ("email", "first_name", "last_name")
    )
    has_name_and_dob = (first_name != "") & (last_name != "") & F.isnotnull("dob")
    return F.array(
        F.when(email.contains("@"), F.array(email)),
        F.when(
            has_name_and_dob,
            F.array(first_name, last_name, F.col("dob").cast("string")),
        ),
    )


def build_identity_links(customers: DataFrame) -> DataFrame:
    """For each shared match key, link its customers to the smallest customer id with that key.

    A key shared by n customers produces n - 1 edges instead of n^2, while still connecting them all.
    """
    match_keys = customers.select(
        "customer_id", F.explode(_match_keys()).alias("trait")
    ).filter("trait IS NOT NULL")
    key_stats = match_keys.groupBy("trait").agg(
        F.min("customer_id").alias("first_id"), F.count("*").alias("holders")
    )
    shared_keys = materialize(
        key_stats.filter("holders > 1").drop("holders"), "shared-traits"
    )
    links = lookup_join(match_keys, shared_keys, "trait", spread_by="customer_id")
    return links.filter("customer_id != first_id").select("customer_id", "first_id")


def customer_identity_clusters(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each customer with their cluster's ``person_id``, size and revenue.

    ``person_id`` is the smallest customer id in the connected component.
    """
    components = connected_components(build_identity_links(customers)).toDF(
        "customer_id", "person_id"
    )
    accounts = (
        customers.join(components, "customer_id", "left")
        .join(sales.groupBy("customer_id").agg(revenue()), "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("person_id", "customer_id").alias("person_id"),
            "revenue",
        )
    )
    accounts = materialize(accounts, "accounts")
    cluster_totals = accounts.groupBy("person_id").agg(
        F.count("*").alias("cluster_size"), money_sum("revenue").alias("person_revenue")
    )
    clustered = lookup_join(
        accounts, cluster_totals, "person_id", spread_by="customer_id"
    )
    return clustered.select(
        "customer_id", "person_id", "cluster_size", "person_revenue"
    )
