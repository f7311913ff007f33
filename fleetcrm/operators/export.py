"""Customer and quote documents for the scheduling service, and storing the
ids it returns.

Documents are built as Spark structs and serialized with ``to_json``, one
per quote; nested units are collected per quote, which is bounded by the
size of a quote, not of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JSON_OPTS = {"ignoreNullFields": "false"}


def named_company(c: str = "st_company_name") -> Column:
    """A usable company name: not NULL, not '' and not '0'."""
    x = F.col(c)
    return x.isNotNull() & (x != "") & (x != "0")


def quotes_of(line_items: DataFrame) -> DataFrame:
    return line_items.select("quote_id", "customer_id").distinct()


def customer_payloads(line_items: DataFrame, customers: DataFrame) -> DataFrame:
    """One customer document per quote whose customer has a company name; a
    customer with several quotes repeats."""
    c = customers.where(named_company()).select(
        F.col("in_customer_id").alias("customer_id"),
        F.to_json(F.struct(
            F.col("in_customer_id").alias("crmCustomerId"), F.col("st_company_name").alias("name"),
            F.col("st_customer_street1").alias("street1"), F.col("st_customer_street2").alias("street2"),
            F.col("st_customer_city").alias("city"), F.col("st_customer_state").alias("state"),
            F.col("st_customer_zip").alias("zipCode"),
        ), JSON_OPTS).alias("payload"))
    return quotes_of(line_items).join(c, "customer_id").select("quote_id", "customer_id", "payload")


def quote_payloads(line_items: DataFrame, customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """One quote document with nested units per quote whose customer already
    has an external id. The address is that of the quote's site with the
    smallest id; units are ordered by line id."""
    ready = customers.where(named_company() & F.col("external_id").isNotNull() & (F.col("external_id") != "")) \
        .select(F.col("in_customer_id").alias("customer_id"), "external_id", "in_franchise_id")
    per_quote = line_items.groupBy("quote_id", "customer_id").agg(
        F.min(F.struct("quote_service_address_id", "service_address_id")).alias("_site"),
        F.array_sort(F.collect_list(F.struct(
            F.col("id").alias("id"), F.col("units").alias("units"),
            F.col("unit_types_display_name").alias("unitTypesDisplayName"),
            F.col("adjusted_price").alias("adjustedPrice"),
        ))).alias("units"),
    )
    a = addresses.select(F.col("in_customer_address_id").alias("_address_id"), "st_service_street1",
                         "st_service_street2", "st_service_city", "st_service_state", "st_service_zip")
    doc = per_quote.join(ready, "customer_id").join(a, F.col("_site.service_address_id") == F.col("_address_id"),
                                                    "left")
    return doc.select("quote_id", F.to_json(F.struct(
        F.col("external_id").alias("customerId"), F.col("in_franchise_id").alias("branchCode"),
        F.col("st_service_street1").alias("street1"), F.col("st_service_street2").alias("street2"),
        F.col("st_service_city").alias("city"), F.col("st_service_state").alias("state"),
        F.col("st_service_zip").alias("zipCode"), F.col("quote_id").alias("crmQuoteId"), "units",
    ), JSON_OPTS).alias("payload"))


def answered_id(body: Column | str) -> Column:
    """``data.id`` of a JSON answer if it is a number or a text other than ''; else NULL, also for text that isn't JSON."""
    found = F.try_variant_get(F.try_parse_json(body), "$.data.id", "variant")
    usable = F.schema_of_variant(found).rlike("^(STRING|BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return F.when(usable, F.nullif(F.try_variant_get(found, "$", "string"), F.lit("")))


def apply_external_ids(customers: DataFrame, line_items: DataFrame, answers: DataFrame) -> dict[str, DataFrame]:
    """Stores the id that the scheduling service last gave each customer or quote.

    ``answers`` has ``activity_id``, ``dt_created``, ``st_type`` ('customer' or 'quote'), ``in_customer_id``, ``quote_id`` and
    the body ``st_text``. An answer without a usable id changes nothing; a record that never got one is in the ``report``
    with the step that failed, its attempts and the last body. Returns also the new ``customer_accounts`` and
    ``quote_line_items``.
    """
    when = F.struct(F.col("dt_created").isNotNull(), "dt_created", "activity_id")
    entity_id = F.when(F.col("st_type") == "quote", F.col("quote_id")).otherwise(F.col("in_customer_id"))
    new_id = answered_id("st_text")
    last = answers.groupBy(F.col("st_type").alias("step"), entity_id.alias("entity_id")).agg(
        F.max_by(new_id, F.when(new_id.isNotNull(), when)).alias("new_id"), F.count("*").alias("attempts"), F.max_by("st_text", when).alias("last_answer"))

    def stored(rows: DataFrame, step: str, key: str) -> DataFrame:
        ids = last.where((F.col("step") == step) & F.col("new_id").isNotNull()).select(F.col("entity_id").alias(key), "new_id")
        return rows.join(ids, key, "left").withColumn("external_id", F.coalesce("new_id", "external_id")).select(*rows.columns)

    return {"customer_accounts": stored(customers, "customer", "in_customer_id"), "quote_line_items": stored(line_items, "quote", "quote_id"),
            "report": last.where("new_id is null").select(F.col("step").alias("failed_step"), "entity_id", "attempts", "last_answer")}


def export_backlog(line_items: DataFrame, customers: DataFrame, answers: DataFrame) -> DataFrame:
    """Quotes without an id from the scheduling service, with the step each is stuck at and the attempts made there.

    ``answers`` holds ``st_type`` ('customer' or 'quote'), ``in_customer_id``, ``quote_id`` and the body ``st_text``.
    Steps: ``get_customer`` (no customer with a name), ``post_customer`` (the customer has no id yet), ``post_quote``.
    """
    def answered(kind: str, key: str) -> DataFrame:
        return answers.where(F.col("st_type") == kind).groupBy(F.col(key).alias(f"{kind}_id")).agg(
            F.count("*").alias(f"{kind}_attempts"), F.max(answered_id("st_text").isNotNull()).alias(f"{kind}_answered"))

    def has(column: str) -> Column:
        return F.coalesce(F.col(column) != "", F.lit(False))

    quotes = line_items.groupBy("quote_id").agg(F.min("customer_id").alias("customer_id"), F.max(has("external_id")).alias("quote_stored"))
    known = customers.select(F.col("in_customer_id").alias("customer_id"), has("external_id").alias("customer_stored"),
                             F.coalesce(~F.col("st_company_name").isin("", "0"), F.lit(False)).alias("named"))
    waiting = quotes.where("not quote_stored").join(answered("quote", "quote_id"), "quote_id", "left").where("not coalesce(quote_answered, false)")
    found = waiting.join(known, "customer_id", "left").join(answered("customer", "in_customer_id"), "customer_id", "left")
    step = F.when(~F.coalesce("named", F.lit(False)), "get_customer") \
        .when(~(F.col("customer_stored") | F.coalesce("customer_answered", F.lit(False))), "post_customer").otherwise("post_quote")
    attempts = F.when(step == "post_customer", F.col("customer_attempts")).when(step == "post_quote", F.col("quote_attempts"))
    return found.select("quote_id", "customer_id", step.alias("step"), F.coalesce(attempts, F.lit(0)).cast("bigint").alias("attempts"))
