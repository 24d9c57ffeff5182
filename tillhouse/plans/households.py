"""Entity resolution that links customer accounts into households."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import amount_or_zero, partial_sum_tally, sum_tally
from tillhouse.operators.components import connected_components
from tillhouse.plans.star import open_star
from tillhouse.scratch import materialize

MIN_PHONE_DIGITS = 7


def customer_account_linking(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts into households by shared email or phone, and total each household's spend.

    Emails are trimmed and matched case-insensitively; phones are matched on digits only. Links are
    transitive, and the household id is its lowest customer id.
    """
    star = open_star(spark, folder)
    customers = star.known("customer")
    components = connected_components(build_account_edges(customers)).toDF(
        "customer_id", "component"
    )
    spend = star.takings().groupBy("customer_id").agg(partial_sum_tally())
    members = materialize(
        customers.join(components, "customer_id", "left")
        .join(spend, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("component", "customer_id").alias("component"),
            "tally",
        )
    )
    # Materialize first: Spark splits a skewed join only if neither side has a pending aggregation.
    households = materialize(
        members.groupBy("component").agg(
            F.min("customer_id").alias("household_id"),
            F.count("*").alias("accounts"),
            amount_or_zero(sum_tally()).alias("household_value"),
        )
    )
    return members.join(households, "component").drop("component", "tally")


def build_account_edges(customers: DataFrame) -> DataFrame:
    """Return edges (a, b) linking each account to the lowest id with the same email or phone.

    A contact shared by n accounts produces n - 1 edges rather than all pairs. Empty emails and
    placeholder phone numbers are ignored.
    """
    email = F.lower(F.trim("email"))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    is_valid_phone = (F.length(digits) >= MIN_PHONE_DIGITS) & digits.rlike("[1-9]")
    match_keys = F.array(
        F.when(email != "", F.concat(F.lit("email:"), email)),
        F.when(is_valid_phone, F.concat(F.lit("phone:"), digits)),
    )
    contacts = customers.select(
        "customer_id", F.explode(match_keys).alias("contact")
    ).dropna()
    shared_contacts = materialize(
        contacts.groupBy("contact")
        .agg(F.min("customer_id").alias("a"), F.count("*").alias("accounts"))
        .filter(F.col("accounts") > 1)
    )
    edges = contacts.join(shared_contacts, "contact").select(
        "a", F.col("customer_id").alias("b")
    )
    return edges.filter(F.col("a") != F.col("b"))
