"""People who are in the data under several employee numbers."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import strip_ws
from ..session import reliable_checkpoint
from ..sources.tables import Sources

TABLES = ["employee", "employee_snapshot", "employee_staging", "history_extract", "app_user"]


def addresses(src: Sources) -> DataFrame:
    """Every pair of an employee number and an email address, in one spelling."""
    parts = [src.table(t).select("employee_number", F.lower(strip_ws("email")).alias("email")) for t in TABLES]
    return functools.reduce(DataFrame.unionByName, parts).where("employee_number IS NOT NULL AND email <> ''").distinct()


def smallest_connected(edges: DataFrame) -> DataFrame:
    """``employee_number`` and the smallest number that shared emails lead to, over any number of steps.

    Each round passes the smallest number on through the emails, then takes over what that
    number itself has found, which doubles the reach; a frequent email is only ever aggregated."""
    labels = edges.groupBy("employee_number").agg(F.min("employee_number").alias("person"))
    while True:
        by_email = edges.join(labels, "employee_number").groupBy("email").agg(F.min("person").alias("person"))
        found = edges.join(by_email, "email").groupBy("employee_number").agg(F.min("person").alias("person"))
        further = found.select(F.col("employee_number").alias("person"), F.col("person").alias("further"))
        found = found.join(further, "person").select("employee_number", F.col("further").alias("person"))
        found = reliable_checkpoint(found)
        moved = found.join(labels.withColumnRenamed("person", "before"), "employee_number").where("person <> before")
        labels = found
        if moved.isEmpty():
            return labels


def same_person_groups(src: Sources) -> DataFrame:
    """Employee numbers that belong together through shared emails, with the smallest one of the
    group, its numbers and its different emails."""
    pairs = reliable_checkpoint(addresses(src))
    shared = pairs.groupBy("email").agg(F.min("employee_number").alias("low"), F.max("employee_number").alias("high")).where("low < high")
    people = smallest_connected(reliable_checkpoint(pairs.join(shared.select("email"), "email")))
    sizes = people.groupBy("person").agg(F.count("*").alias("numbers"))
    emails = pairs.join(people, "employee_number").select("person", "email").distinct().groupBy("person").agg(F.count("*").alias("emails"))
    return people.join(sizes, "person").join(emails, "person").select("employee_number", "person", "numbers", "emails")
