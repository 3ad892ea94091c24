"""Cluster customers who share an identity document or bank account."""

from pyspark.sql import DataFrame

from creditloom.functions.text import missing_to_null
from creditloom.operators.components import connected_components
from creditloom.operators.relational import aggregate, join_lookup
from creditloom.scratch import materialise

_IDENTIFIER_COLUMNS = ("kind", "issuer", "number")


def cluster_customers(demographics: DataFrame) -> DataFrame:
    """Return each customer's cluster id (the cluster's lowest ``cust_id``) and cluster size.

    Clusters are connected components, so links are transitive. Customers sharing an identifier are
    linked to the one with the lowest id rather than pairwise, so a widely shared identifier adds only
    one edge per customer.
    """
    customers = demographics.filter("cust_id IS NOT NULL")
    identifiers = customers.selectExpr(
        "cust_id",
        f"""stack(3,
            'voter', '', {missing_to_null("voter_id")},
            'national', '', {missing_to_null("national_id")},
            'bank', {missing_to_null("bank_code")}, {missing_to_null("account_no")}
        ) AS ({", ".join(_IDENTIFIER_COLUMNS)})""",
    ).filter("issuer IS NOT NULL AND number IS NOT NULL")
    cust_id_ranges = aggregate(
        identifiers, _IDENTIFIER_COLUMNS, lowest="min(cust_id)", highest="max(cust_id)"
    )
    edges = join_lookup(
        identifiers,
        cust_id_ranges.filter("lowest < highest"),
        _IDENTIFIER_COLUMNS,
        "inner",
    )
    components = connected_components(edges.selectExpr("lowest AS a", "cust_id AS b"))

    components = materialise(components.withColumnRenamed("node", "cust_id"))
    clusters = aggregate(
        components, ["component"], lowest="min(cust_id)", members="count(*)"
    )
    return (
        customers.select("cust_id")
        .distinct()
        .join(join_lookup(components, clusters, ["component"]), "cust_id", "left")
        .selectExpr(
            "cust_id",
            "coalesce(lowest, cust_id) AS cluster_id",
            "coalesce(members, 1) AS cluster_size",
        )
    )
