"""Identity resolution for accounts that share an email address or a phone number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.text import empty_to_null, normalize
from tillworks.operators.graph.components import connected_components
from tillworks.operators.joins import lookup
from tillworks.operators.lineage import pin


def linked_accounts(users: DataFrame) -> DataFrame:
    """Return each user id with the smallest id and the size of its connected component.

    Accounts sharing a contact are linked to the smallest id among them rather than pairwise, so
    the number of edges grows linearly even for a widely shared phone number.
    """
    accounts = users.filter(F.col("id").isNotNull())
    phone_digits = F.regexp_replace("phone", "[^0-9]+", "")
    contact_keys = F.array(
        F.concat(F.lit("email:"), empty_to_null(normalize("email"))),
        F.concat(F.lit("phone:"), F.when(phone_digits.rlike("[1-9]"), phone_digits)),
    )
    contacts = pin(
        accounts.select("id", F.explode(contact_keys).alias("contact"))
        .dropna()
        .distinct()
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("id").alias("first_holder"), F.count("*").alias("n_holders"))
        .filter(F.col("n_holders") > 1)
    )
    edges = lookup(contacts, shared_contacts, "contact", "inner").select(
        F.col("id").alias("a"), F.col("first_holder").alias("b")
    )
    nodes = accounts.select(F.col("id").alias("node")).distinct()
    return nodes.join(connected_components(edges), "node", "left").select(
        F.col("node").alias("user_id"),
        F.coalesce("first_node", "node").alias("group_id"),
        F.coalesce("n_nodes", F.lit(1)).alias("group_size"),
    )
