"""Input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tonewatch.session import MAX_LEGAL_FORMS, collect_bounded
from tonewatch.sources import schemas
from tonewatch.sources.folders import exists, read_folder


class _InputTable:
    """A descriptor on ``Inputs`` that reads the table matching its attribute name, using the declared schema.

    An ``optional`` table may not exist on the first run; if missing, it is read as an empty DataFrame.
    """

    def __init__(self, schema: str, optional: bool = False):
        self.schema = schema
        self.optional = optional

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(self, inputs: "Inputs", owner: type) -> DataFrame:
        if inputs is None:
            return self
        if self.optional:
            return read_folder(inputs.spark, inputs.path(self.name), self.schema)
        return inputs.spark.read.schema(self.schema).parquet(inputs.path(self.name))


@dataclass(frozen=True)
class Inputs:
    """The input tables in a directory. Only the tables that a job reads need to exist."""

    spark: SparkSession
    folder: str

    news_articles = _InputTable(schemas.NEWS_ARTICLES)
    article_meta = _InputTable(schemas.ARTICLE_META)
    vendor_files = _InputTable(schemas.VENDOR_FILES)
    vendor_rows = _InputTable(schemas.VENDOR_ROWS)
    watchlist = _InputTable(schemas.WATCHLIST)
    screened_log = _InputTable(schemas.SCREENED_LOG, optional=True)
    name_corrections = _InputTable(schemas.NAME_CORRECTIONS, optional=True)
    extra_aliases = _InputTable(schemas.EXTRA_ALIASES, optional=True)
    translation_cache = _InputTable(schemas.TRANSLATION_CACHE, optional=True)
    translator_replies = _InputTable(schemas.TRANSLATOR_REPLIES, optional=True)
    legal_forms = _InputTable(schemas.LEGAL_FORMS)
    mention_reviews = _InputTable(schemas.MENTION_REVIEWS, optional=True)
    documents = _InputTable(schemas.DOCUMENTS)

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def spellings(self) -> list[str]:
        """Return the legal-form spellings ordered by ``form_no``, collected to the driver to build a single regex."""
        if not exists(self.spark, self.path("legal_forms")):
            raise FileNotFoundError(
                f"{self.path('legal_forms')} must list the company forms to strip from names"
            )
        return [
            form.spelling
            for form in collect_bounded(
                self.legal_forms.orderBy("form_no"), MAX_LEGAL_FORMS
            )
        ]
