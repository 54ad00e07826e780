"""A stored search index: from words, tags and names to the posts that hold them.

The index is a growing table of changes.  A row says that a post has gained (+1) or lost (-1) a term, so
the sum over a term's rows is the number of posts that hold it now.  New captures add rows only for terms
that they change.  Rows are written in ranges of the terms: a search reads the few files and row groups whose range has its
own terms, and a very common term fills several files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from credence.functions import text as T
from credence.operators.search import match_predicate, normalize
from credence.session import materialize
from credence.sources.log import AppendedTable
from credence.sources.posts import latest_captures, merge_posts

SCHEMA = StructType([StructField("kind", StringType()), StructField("term", StringType()),
                     StructField("id", LongType()), StructField("change", IntegerType())])
SEARCHED = ["full_text", "entities"]


def terms_of(posts: DataFrame) -> DataFrame:
    """What each post can be found by: (id, kind, term), each once for a post.  Null texts and entities give nothing.

    Symbols are kept so that a search for nothing but symbols can use the index too.
    """
    atoms = T.match_atoms(F.lower("full_text"))
    is_word = lambda atom: F.regexp_like(atom, F.lit(f"^[{T.WORD_CHARS}]"))
    found = {"tag": F.transform("entities.hashtags", lambda h: F.lower(h["text"])),
             "name": F.transform("entities.user_mentions", lambda m: F.lower(m["screen_name"]))}

    def entries(kind: str, terms: Column) -> Column:
        different = F.array_distinct(F.array_compact(F.coalesce(terms, F.array().cast("array<string>"))))
        return F.transform(different, lambda term: F.struct(F.lit(kind).alias("kind"), term.alias("term")))

    # Words and symbols come from one list, so each text is taken apart once.
    from_text = F.transform(F.coalesce(atoms, F.array().cast("array<string>")),
                            lambda a: F.struct(F.when(is_word(a), "word").otherwise("symbol").alias("kind"), a.alias("term")))
    every = F.concat(from_text, *[entries(kind, terms) for kind, terms in found.items()])
    return posts.select("id", F.explode(every).alias("entry")).select("id", "entry.kind", "entry.term")


class SearchIndex:
    """The index kept in one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = AppendedTable(spark, root, SCHEMA)

    def _add(self, changes: DataFrame, token: str) -> bool:
        ranges = changes.select(*SCHEMA.names).repartitionByRange("kind", "term", "id").sortWithinPartitions("kind", "term", "id")
        return self.table.append(ranges, token)

    def build(self, posts: DataFrame, token: str = "first posts") -> bool:
        """Index the latest capture of all ``posts``; ``token`` names them, so that a second run adds nothing."""
        return self._add(terms_of(latest_captures(posts, columns=SEARCHED)).withColumn("change", F.lit(1)), token)

    def update(self, posts: DataFrame, parsed: DataFrame, token: str) -> bool:
        """Follow the merge of ``parsed`` captures into ``posts``, which the index has up to now.

        Only posts that were captured again or are new are looked at.
        """
        ids = materialize(parsed.select("id").distinct())
        before = materialize(latest_captures(posts.join(ids, "id", "left_semi")))
        changes = (terms_of(before).withColumn("change", F.lit(-1))
                   .unionByName(terms_of(merge_posts(before, parsed)).withColumn("change", F.lit(1))))
        changes = changes.groupBy("kind", "term", "id").agg(F.sum("change").cast("int").alias("change")).where("change != 0")
        return self._add(changes, token)

    def counts(self) -> DataFrame:
        """How many posts hold each term: (kind, term, posts)."""
        sums = self.table.read().groupBy("kind", "term").agg(F.sum("change").alias("posts"))
        return sums.where("posts > 0")

    def candidates(self, query: str) -> DataFrame:
        """Ids of the posts that hold all terms of ``query``: for a #tag or an @name, those are the results."""
        q, spark = normalize(query), self.table.spark
        if not q:
            return spark.createDataFrame([], "id long")
        if q[0] in "#@":
            wanted = F.col("kind") == ("tag" if q[0] == "#" else "name")
            terms = [q[1:]]
        else:
            atoms = spark.range(1).select(T.match_atoms(F.lit(q)).alias("a"), F.regexp_extract_all(F.lit(q), F.lit(f"[{T.WORD_CHARS}]+"), 0).alias("w")).first()
            wanted = F.col("kind") == ("word" if atoms.w else "symbol")
            terms = sorted(set(atoms.w or atoms.a))
        held = (self.table.read().where(wanted & F.col("term").isin(terms)).groupBy("id", "term").agg(F.sum("change").alias("held"))
                .where("held > 0"))
        return held.groupBy("id").agg(F.count("*").alias("terms")).where(F.col("terms") == len(terms)).select("id")

    def search(self, posts: DataFrame, query: str) -> DataFrame:
        """The posts that ``search_posts`` finds in the indexed store ``posts``; only texts of candidates are read through."""
        candidates = materialize(self.candidates(query))
        return latest_captures(posts.join(candidates, "id", "left_semi")).where(match_predicate(query))
