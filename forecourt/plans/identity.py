"""Who is behind the customer ids: clusters with shared contact details, and persons."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt import functions as fx
from forecourt.operators.graph import connected_components

# Separates the parts of a composite address key; it cannot occur in the text columns.
_SEP = "\u0001"


def identity_memberships(dim_customers: DataFrame) -> DataFrame:
    """(customer_id, key) for each usable phone, email and full address a customer carries."""
    phone = F.when(F.col("phone").isNotNull() & (F.col("phone") != ""), F.concat(F.lit("p:"), F.col("phone")))
    email = F.when(F.col("email").isNotNull() & (F.col("email") != ""), F.concat(F.lit("e:"), F.col("email")))
    address = F.when(
        F.col("address").isNotNull() & F.col("city").isNotNull() & F.col("zip").isNotNull(),
        F.concat_ws(_SEP, F.lit("a:"), F.col("address"), F.col("city"), F.col("zip")),
    )
    keys = F.filter(F.array(phone, email, address), lambda k: k.isNotNull())
    return dim_customers.select("customer_id", F.explode(keys).alias("key"))


def customer_identity_clusters(dim_customers: DataFrame) -> DataFrame:
    """Per customer: the lowest customer id of its connected component and the component size."""
    labels = connected_components(
        dim_customers.select("customer_id"), "customer_id", identity_memberships(dim_customers), "key"
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        "customer_id", F.col("component").alias("cluster_id"), "cluster_size"
    )


#: Short forms of first names and the names they stand for.
NICKNAMES = {
    "Bob": "Robert", "Bill": "William", "Rick": "Richard", "Jim": "James", "Liz": "Elizabeth", "Kate": "Katherine",
    "Peggy": "Margaret", "Tony": "Anthony", "Dan": "Daniel", "Sam": "Samuel", "Pat": "Patricia", "Jen": "Jennifer",
    "Tom": "Thomas", "Mike": "Michael", "Alex": "Alexander", "Vicky": "Victoria",
}


def _plain_name(name: str) -> Column:
    """A name without outer spaces and in lower case; NULL when nothing is left."""
    return F.nullif(F.lower(F.trim(name)), F.lit(""))


def resolve_customer_persons(raw_customers: DataFrame, nicknames: Mapping[str, str] = NICKNAMES) -> DataFrame:
    """Per customer: the lowest customer id of the same person, and how many ids the person has.

    Two customers are one person when first name, last name and birth date are
    equal and they share a phone, an email or a full address; so relatives who
    live together stay apart. A nickname equals the name it stands for. What is
    missing, empty or not a usable phone or date matches nothing.
    """
    full = F.create_map(*(F.lit(n.lower()) for pair in nicknames.items() for n in pair)) if nicknames else None
    first = _plain_name("first_name")
    known = raw_customers.select(
        "customer_id", (F.coalesce(full[first], first) if nicknames else first).alias("first"),
        _plain_name("last_name").alias("last"), fx.parse_date("date_of_birth").alias("born"),
        *(F.nullif(c, F.lit("")).alias(n) for n, c in (("phone", fx.clean_phone("phone")), ("email", fx.clean_email("email")),
                                                      *((c, F.col(c)) for c in ("address", "city", "zip")))))
    contacts = F.array(F.struct(F.lit("phone").alias("kind"), F.array("phone").alias("value")),
                       F.struct(F.lit("email").alias("kind"), F.array("email").alias("value")),
                       F.struct(F.lit("address").alias("kind"), F.array("address", "city", "zip").alias("value")))
    shared = known.where("first is not null and last is not null and born is not null").select(
        "customer_id", "first", "last", "born", F.explode(contacts).alias("contact")).where(
        ~F.exists("contact.value", lambda v: v.isNull())).select(
        "customer_id", F.to_json(F.struct("first", "last", "born", "contact")).alias("key"))
    persons = connected_components(raw_customers.select("customer_id"), "customer_id", shared, "key")
    sizes = persons.groupBy("component").agg(F.count(F.lit(1)).alias("customer_count"))
    return persons.join(sizes, "component").select("customer_id", F.col("component").alias("person_id"), "customer_count")
