"""The full preparation as one object whose stages are built lazily and shared.

`Study(persons, dwellings)` exposes every intermediate table of the
preparation. Most households are small: their rows are shuffled to one partition
once, where children meet parents and stand-ins without moving again. Households with
many roster lines are stored apart and prepared by steps that split them across tasks; numbering their
children runs a Spark job. All else is a lazy plan.
"""

from __future__ import annotations

from functools import cached_property, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from ..sources.tables import HOUSEHOLD_KEY, read_dwellings, read_persons
from . import household as hh


class Study:
    def __init__(self, persons: DataFrame, dwellings: DataFrame, rules: hh.StudyRules = hh.RULES):
        self.persons = persons
        self.dwellings = dwellings
        self.rules = rules

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, rules: hh.StudyRules = hh.RULES) -> "Study":
        return cls(read_persons(spark, data_dir), read_dwellings(spark, data_dir), rules)

    @cached_property
    def housing(self) -> DataFrame:
        return hh.housing_quality(self.dwellings, self.rules)

    @cached_property
    def recoded(self) -> DataFrame:
        return hh.recode_persons(self.persons, self.rules)

    @cached_property
    def recoded_rows(self) -> DataFrame:
        """Recoded roster rows with exact repeats kept (for stages that deduplicate their output)."""
        return hh.recode_persons(self.persons, self.rules, distinct=False)

    @cached_property
    def features(self) -> DataFrame:
        return hh.person_features(self.persons, self.housing, self.rules)

    @cached_property
    def children(self) -> DataFrame:
        """Study children with their schooling outcomes."""
        return hh.with_schooling_outcomes(hh.child_sample(self.features, self.rules))

    @cached_property
    def by_size(self) -> tuple[DataFrame, DataFrame | None]:
        """Roster rows of small households, and of the others, if there are any.

        Large households are those with roster lines beyond the first block. Rows
        that lack a part of the household key go with them, as their joins must match missing keys. These rows are
        stored, as several steps read them and would each search the whole roster.
        """
        unkeyed = reduce(or_, [F.col(k).isNull() for k in HOUSEHOLD_KEY])
        large = self.persons.where((hh.line_block("l02") != 0) & ~unkeyed).select(*HOUSEHOLD_KEY).distinct()
        if self.persons.where(unkeyed | (hh.line_block("l02") != 0)).isEmpty():
            return self.persons, None
        small = self.persons.where(~unkeyed).join(F.broadcast(large), HOUSEHOLD_KEY, "left_anti")
        others = self.persons.join(F.broadcast(large), HOUSEHOLD_KEY, "left_semi").unionByName(self.persons.where(unkeyed))
        return small.select(*self.persons.columns), stored(others.select(*self.persons.columns))

    @cached_property
    def mothers(self) -> DataFrame:
        return hh.parent_table(self.recoded_rows, "mother")

    @cached_property
    def fathers(self) -> DataFrame:
        return hh.parent_table(self.recoded_rows, "father")

    @cached_property
    def proxies(self) -> DataFrame:
        """Both stand-in parents per household, from one aggregate."""
        return hh.household_proxies(self.recoded.where(hh.is_adult(self.rules)), self.rules)

    @cached_property
    def female_proxy(self) -> DataFrame:
        return hh.proxy_of(self.proxies, "femcare")

    @cached_property
    def male_proxy(self) -> DataFrame:
        return hh.proxy_of(self.proxies, "mencare")

    def caretaker_rows(self, ordered: bool = False) -> DataFrame:
        """Children with both parents attached and classed; if `ordered`, with birth order."""
        return self._rows(ordered, filled=False)

    def imputed_rows(self, ordered: bool = False) -> DataFrame:
        """Analysis rows: caretaker rows with parent attributes filled from the stand-ins."""
        return self._rows(ordered, filled=True)

    @cached_property
    def analysis(self) -> DataFrame:
        """Analysis rows carrying every child column, birth order and twins included."""
        return self._rows(ordered=True, filled=True, twins=True)

    def _rows(self, ordered: bool, filled: bool, twins: bool = False) -> DataFrame:
        small, others = self.by_size
        rows = self._family_rows(small, ordered, filled, twins)
        if others is None:
            return rows
        # the dwellings of small households needn't be shuffled again for the large ones
        housed = F.broadcast(others.select(*HOUSEHOLD_KEY).distinct())
        dwellings = self.dwellings.join(housed, HOUSEHOLD_KEY, "left_semi").select(*self.dwellings.columns)
        return rows.unionByName(Study(others, dwellings, self.rules)._split_rows(ordered, filled, twins))

    def _family_rows(self, persons: DataFrame, ordered: bool, filled: bool, twins: bool) -> DataFrame:
        shares, parts = hh.household_shares(hh.household_parts(self.persons))
        rows = [self._share_rows(persons.where(s), self.dwellings.where(s), parts, ordered, filled, twins) for s in shares]
        return reduce(DataFrame.unionByName, rows)

    def _share_rows(
        self, persons: DataFrame, dwellings: DataFrame, parts: int | None, ordered: bool, filled: bool, twins: bool
    ) -> DataFrame:
        housing = hh.housing_quality(dwellings, self.rules, parts)
        features = hh.family_features(persons, housing, self.rules, parts, whole=ordered or twins)
        children = hh.with_schooling_outcomes(hh.child_sample(features, self.rules))
        roster = hh.family_roster(persons, self.rules, parts, averaged=filled)
        children = hh.with_family_order(children) if ordered else children
        children = hh.with_family_twins(children) if twins else children
        # one row for each household holds what parents pass on, and the stand-ins if they are needed
        if filled:
            families = hh.household_proxies(roster, self.rules, [hh.family_members()]).drop("hhid")
        else:
            families = roster.groupBy(*HOUSEHOLD_KEY).agg(hh.family_members())
        rows = hh.with_family_caretaker(children.join(families, HOUSEHOLD_KEY, "left"))
        return hh.with_family_imputation(rows) if filled else rows

    def _split_rows(self, ordered: bool, filled: bool, twins: bool) -> DataFrame:
        children = hh.with_birth_order(self.children) if ordered else self.children
        children = hh.with_twin_flag(children) if twins else children
        rows = hh.with_caretaker(children, hh.roster_attributes(self.recoded_rows))
        return hh.with_parent_imputation(rows, self.proxies) if filled else rows
