"""Probabilistic entity resolution: find people registered under multiple customer ids and merge their records.

Matching uses three fields: given name, surname and birth date. Ids match if their rows share a contact (address, email
or phone number), agree on at least two fields, and have match odds of at least ``MIN_MATCH_ODDS``. One scoring rule
covers every case: the odds rise as the contact is shared by fewer ids and the field values get rarer. Duplicates at a
home address can therefore match despite a missing name or changed surname, while people with the same name who share
a switchboard number do not. In addition:

* A conflicting given name or birth date lowers the odds, which separates twins, or a parent and child with the same
  name. The penalty is smaller when the birth date is likely to be a placeholder.
* A row that is missing one of those fields and could match two different people is linked to neither.

Rows are grouped by match key and linked to the minimum id in their group, which avoids pairwise comparisons.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    explode_outer,
    expr,
    get,
    greatest,
    least,
    lit,
    md5,
    product,
    struct,
    try_divide,
    unhex,
    when,
)

from bankflow.customers.links import (
    find_group_members,
    assign_customer_groups,
    find_shared_contacts,
)
from bankflow.entities import CUSTOMERS
from bankflow.functions.keys import address_key, email_key, tokenize_name, phone_key
from bankflow.functions.literals import string_array_literal
from bankflow.functions.rules import is_plausible_birth_date
from bankflow.operators.skew import lookup_join
from bankflow.operators.versions import get_latest_records
from bankflow.sources.scratch import materialize

ATTRIBUTE_COLUMNS = CUSTOMERS.columns[1:]
ADDRESS_COLUMNS = ("address", "city", "country")

# Surname particles and suffixes, ignored during matching because they are recorded inconsistently.
SURNAME_AFFIXES = (
    "al bin da de del den der di du el ii iii jr la le sr st van von".split()
)

# Minimum odds of a true match versus a coincidental one.
MIN_MATCH_ODDS = 2
# Priors: the fraction of people with a second id, and the number of relatives among those sharing a contact.
PRIOR_DUPLICATE_RATE = 0.01
ASSUMED_RELATIVE_COUNT = 3
# Smoothing term added to the population size so that value frequencies are not overestimated on small datasets.
POPULATION_PSEUDOCOUNT = 100
MATCH_FIELDS = ("given", "surname", "born")


class CustomerResolver:
    """Resolve customer rows to distinct people, each identified by their minimum customer id."""

    def __init__(self, customers: DataFrame, today: date):
        self._customers = customers.filter(col("customer_id").isNotNull())
        birth_date = col("date_of_birth")
        is_valid_birth_date = is_plausible_birth_date(birth_date, today) & (
            birth_date <= today
        )
        self._born = when(is_valid_birth_date, birth_date).cast("string")
        self._given = get(tokenize_name(col("first_name")), 0)
        self._surnames = array_except(
            tokenize_name(col("last_name")), string_array_literal(SURNAME_AFFIXES)
        )
        self._values = self._value_statistics()

    def ids(self) -> DataFrame:
        """Map each ``customer_id`` to its ``person_id`` and that person's id count."""
        return assign_customer_groups(self._customers, self._same_person()).selectExpr(
            "customer_id", "group_id AS person_id", "group_size AS id_count"
        )

    def records(self) -> DataFrame:
        """Build one golden record per person from the latest row of each of their customer ids.

        Each field takes its latest usable value, the address columns all come from the same row, and
        ``customer_since`` takes the earliest date.
        """
        latest_df = get_latest_records(self._customers, "customer_id")
        members_df = materialize(
            find_group_members(self._same_person()), "duplicate-ids"
        )
        unmatched_df = latest_df.join(
            members_df, "customer_id", "left_anti"
        ).selectExpr("customer_id AS person_id", *ATTRIBUTE_COLUMNS, "1L AS id_count")
        return unmatched_df.unionByName(
            self._merged(latest_df.join(members_df, "customer_id"))
        )

    def _merged(self, duplicates_df: DataFrame) -> DataFrame:
        quality_scores = {
            "first_name": self._given.isNotNull(),
            "last_name": get(self._surnames, 0).isNotNull(),
            "date_of_birth": -col("of_born.doubt"),
        }
        independent_columns = [
            name
            for name in ATTRIBUTE_COLUMNS
            if name not in ("customer_since", *ADDRESS_COLUMNS)
        ]
        address_completeness = sum(
            col(name).isNotNull().cast("int") for name in ADDRESS_COLUMNS
        )
        return (
            self._with_statistics(duplicates_df.withColumn("born", self._born), "born")
            .groupBy(col("group_id").alias("person_id"))
            .agg(
                *(
                    _select_best_value(
                        col(name), quality_scores.get(name, lit(0))
                    ).alias(name)
                    for name in independent_columns
                ),
                _select_best_value(
                    struct(*ADDRESS_COLUMNS), address_completeness
                ).alias("place"),
                F.min("customer_since").alias("customer_since"),
                count("*").alias("id_count"),
            )
            .select("*", "place.*")
            .drop("place")
        )

    def _with_traits(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                "given": self._given,
                "born": self._born,
                "surname": explode_outer(self._surnames),
            }
        )

    def _value_statistics(self) -> DataFrame:
        """Compute frequency statistics for each value of each match field.

        ``chance`` is the probability that an unrelated customer has the same value. ``doubt`` is the probability that
        the value is a placeholder: for a birth date, the fraction of its id count above the outlier threshold (the
        mean count per date plus six Poisson standard deviations).
        """
        values_df = (
            self._with_traits(self._customers)
            .unpivot("customer_id", list(MATCH_FIELDS), "trait", "value")
            .dropna()
        )
        counts_df = materialize(
            values_df.groupBy("trait", "value").agg(
                count_distinct("customer_id").alias("ids")
            ),
            "traits",
        )
        customer_count = self._customers.select("customer_id").distinct().count()
        mean_dob_count = (
            counts_df.filter("trait = 'born'").select(avg("ids")).first()[0] or 0
        )
        excess_ratio = when(
            col("trait") == "born",
            1 - (mean_dob_count + 6 * mean_dob_count**0.5) / col("ids"),
        )
        frequency = (
            (col("ids") - 1) / (customer_count + POPULATION_PSEUDOCOUNT)
        ).alias("chance")
        return counts_df.select(
            "trait",
            "value",
            struct(frequency, greatest(excess_ratio, lit(1e-12)).alias("doubt")),
        )

    def _with_statistics(self, df: DataFrame, *fields: str) -> DataFrame:
        for field in fields:
            stats_df = (
                self._values.filter(col("trait") == field)
                .drop("trait")
                .toDF(field, f"of_{field}")
            )
            df = lookup_join(df, stats_df, field, "left")
        return df

    def _same_person(self) -> DataFrame:
        """Return edges linking each matched id to the minimum id with the same match key.

        If rows conflict on the field omitted from the key, the odds are multiplied by the placeholder probability
        (``doubt``) of every conflicting value except the most reliable one.
        """
        match_keys_df = materialize(self._claims(), "identity-claims")
        placeholder_prob = col("doubt")
        accepted_keys_df = (
            match_keys_df.groupBy("claim", "odds", "third", "doubt")
            .agg(
                F.min("customer_id").alias("first"), F.max("customer_id").alias("last")
            )
            .groupBy("claim", "odds")
            .agg(
                F.min("first").alias("b"),
                F.max("last").alias("last"),
                coalesce(
                    product(placeholder_prob) / F.min(placeholder_prob), lit(1)
                ).alias("agreement"),
            )
            .filter(f"b < last AND odds * agreement >= {MIN_MATCH_ODDS}")
            .select("claim", "b")
        )
        members_df = match_keys_df.selectExpr("claim", "customer_id AS a")
        return (
            lookup_join(members_df, accepted_keys_df, "claim")
            .select("a", "b")
            .distinct()
        )

    def _candidates(self) -> DataFrame:
        """Return each row once per ``contact`` it shares with another id. This blocking step drops most rows."""
        contact_keys = array(
            address_key(col("address")),
            email_key(col("email")),
            phone_key(col("phone_number")),
        )
        identity_columns = ("customer_id", "first_name", "last_name", "date_of_birth")
        contacts_df = self._customers.select(
            *identity_columns, explode(contact_keys).alias("contact")
        )
        return find_shared_contacts(contacts_df.dropna(subset="contact"))

    def _claims(self) -> DataFrame:
        """Build a hashed match key (``claim``) for each candidate row, contact and combination of match fields.

        ``third`` holds the given name or birth date omitted from the key. ``odds`` is the ratio of expected duplicates
        to expected coincidental matches, whether relatives or unrelated, among the other ids sharing the contact.
        """
        candidates_df = self._with_statistics(
            materialize(self._with_traits(self._candidates()), "candidates"),
            *MATCH_FIELDS,
        )
        other_id_count = col("sharers") - 1
        field_combinations = expr(
            """stack(4,
                given || '|' || surname || '|' || born, namesakes * of_given.chance * of_born.chance, NULL, NULL,
                given || '|' || surname || '|', namesakes * of_given.chance, born, of_born.doubt,
                given || '||' || born, (sharers - 1) * of_given.chance * of_born.chance, NULL, NULL,
                '|' || surname || '|' || born, namesakes * of_born.chance, given, of_given.doubt)"""
        )
        match_key = unhex(md5(concat_ws("|", "traits", "contact"))).alias("claim")
        odds = try_divide(
            PRIOR_DUPLICATE_RATE + 1 / col("sharers"), "coincidences"
        ).alias("odds")
        return (
            candidates_df.withColumn(
                "namesakes",
                least(
                    other_id_count,
                    ASSUMED_RELATIVE_COUNT + other_id_count * col("of_surname.chance"),
                ),
            )
            .select(
                "customer_id",
                "contact",
                "sharers",
                field_combinations.alias("traits", "coincidences", "third", "doubt"),
            )
            .filter("traits IS NOT NULL AND coincidences > 0")
            .select("customer_id", match_key, odds, "third", "doubt")
        )


def _select_best_value(value: Column, quality_score: Column) -> Column:
    """Select the value with the highest quality score. Ties prefer non-null values, then the latest ``loaded_at``."""
    return F.max(
        struct(quality_score, value.isNotNull(), "loaded_at", value.alias("value"))
    )["value"]
