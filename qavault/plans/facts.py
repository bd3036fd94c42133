"""Posts, comments and users as the analytics need them: one table each, from one scan.

A vault keeps a comment's text, its post and its writer in three tables that join on
32-byte hashes. Where a vault is only planned over the raw exports, the same rows
come straight from one scan of each export, keyed by its integer ids.

Both classes offer the same columns. ``post``, ``comment`` and ``user`` are
keys, hashes or ids; ``owner`` and ``author`` are users. A key that is null, or
that names no row, belongs to nothing; joins with the table it refers to drop it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qavault.operators import staging as S
from qavault.operators.vault import LoadTime, load_time_column
from qavault.plans.model import EVENT_TIME, SATELLITES


class StoredFacts:
    """Facts of a stored vault."""

    def __init__(self, vault: Mapping[str, DataFrame]):
        self.vault = vault

    def posts(self, clock: str = "load_date") -> DataFrame:
        """``(post, owner, at, tags)``, one row per post."""
        owners = self.vault["link_post_user"].select("post_hk", F.col("user_hk").alias("owner"))
        return (self.vault["sat_post"].select("post_hk", F.col(clock).alias("at"), "tags").join(owners, "post_hk", "left")
                .withColumnRenamed("post_hk", "post"))

    def comments(self, clock: str = "load_date") -> DataFrame:
        """``(comment, post, at, text)``, one row per comment."""
        posts = self.vault["link_post_comment"].select("comment_hk", F.col("post_hk").alias("post"))
        return (self.vault["sat_comment"].select("comment_hk", F.col(clock).alias("at"), "text").join(posts, "comment_hk", "left")
                .withColumnRenamed("comment_hk", "comment"))

    def written_comments(self, clock: str = "load_date") -> DataFrame:
        """``comments`` with ``author``."""
        authors = self.vault["link_user_comment"].select(F.col("comment_hk").alias("comment"), F.col("user_hk").alias("author"))
        return self.comments(clock).join(authors, "comment", "left")

    def users(self) -> DataFrame:
        """``(user, user_business_key, displayname)``, one row per user."""
        return (self.vault["hub_user"].select("user_hk", "user_business_key")
                .join(self.vault["sat_user"].select("user_hk", "displayname"), "user_hk").withColumnRenamed("user_hk", "user"))


class ExportFacts:
    """Facts of a vault that is planned over raw exports, with the load times it would have."""

    def __init__(self, sources: Mapping[str, DataFrame], load_date: LoadTime | Mapping[str, LoadTime]):
        self.sources, self.load_date = sources, load_date

    def _at(self, source: str, entity: str, clock: str) -> Column:
        df = self.sources[source]
        if clock == "creationdate":
            return EVENT_TIME[entity].column(df)
        return load_time_column(self.load_date[source] if isinstance(self.load_date, Mapping) else self.load_date, df)

    def _text(self, source: str, entity: str, name: str) -> Column:
        [attribute] = [a for a in SATELLITES[entity].attributes if a.name == name]
        return attribute.column(self.sources[source])

    def _reference(self, source: str, column: str) -> Column:
        """An id in which 0 stands for none."""
        key = S.integer_value(self.sources[source], column)
        return F.when(key != 0, key)

    def posts(self, clock: str = "load_date") -> DataFrame:
        df = self.sources["posts"]
        return df.select(S.integer_value(df, "Id").alias("post"), self._reference("posts", "OwnerUserId").alias("owner"),
                         self._at("posts", "post", clock).alias("at"), self._text("posts", "post", "tags"))

    def written_comments(self, clock: str = "load_date") -> DataFrame:
        df = self.sources["comments"]
        return df.select(S.integer_value(df, "Id").alias("comment"), self._reference("comments", "PostId").alias("post"),
                         self._at("comments", "comment", clock).alias("at"), self._text("comments", "comment", "text"),
                         self._reference("comments", "UserId").alias("author"))

    def comments(self, clock: str = "load_date") -> DataFrame:
        return self.written_comments(clock).drop("author")

    def users(self) -> DataFrame:
        df = self.sources["users"]
        key = S.integer_value(df, "Id")
        return df.select(key.alias("user"), key.alias("user_business_key"), self._text("users", "user", "displayname"))


def facts_of(vault: Mapping[str, DataFrame]) -> StoredFacts | ExportFacts:
    """The facts that a planned vault offers itself, or those of its tables."""
    return getattr(vault, "facts", None) or StoredFacts(vault)
