"""DDL schemas for the input tables and the tables shared between jobs."""

NEWS_ARTICLES = (
    "partition_time timestamp, article_date bigint, source_name string, document_identifier string, "
    "persons string, organizations string, v2tone string"
)
ARTICLE_META = "url string, seen_at timestamp, title string, lang string"
VENDOR_FILES = "file_id bigint, file_name string, sent_at timestamp, csv_text string"
VENDOR_ROWS = "row_no bigint, vendor_id string, sid string, vendor_name string"
WATCHLIST = (
    "watch_id bigint, vendor_id string, sid string, vendor_name string, name_clean string, name_noabbr string, "
    "name_translated string, name_lang string, name_translated_noabbr string"
)
SCREENED_LOG = "watch_id bigint"
NAME_CORRECTIONS = "vendor_id string, corrected_name string"
EXTRA_ALIASES = "vendor_id string, alias_name string"
TRANSLATION_CACHE = "name_clean string, name_translated string, name_lang string"
TRANSLATOR_REPLIES = (
    "reply_id bigint, source_text string, detected_lang string, reply_text string"
)
LEGAL_FORMS = "form_no bigint, spelling string"
MENTION_REVIEWS = "review_id bigint, vendor_id string, document_identifier string, is_vendor boolean, reviewed_at timestamp"
DOCUMENTS = "doc_id bigint, text string, lang string"

NEGATIVE_NEWS = "article_date bigint, document_identifier string, persons string, organizations string, tone double"
VENDOR_BATCH = (
    "watch_id bigint, vendor_id string, sid string, vendor_names array<string>"
)
NEWS = f"{VENDOR_BATCH}, {NEGATIVE_NEWS}, title string, lang string"


def get_column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema defined in this module."""
    return [field.split()[0] for field in schema.split(", ")]
