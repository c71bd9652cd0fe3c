"""Document table conventions and helpers shared by the corpus operators.

Operators read `doc_id` and `text`. Reports contain only their own columns and filters return the input columns
unchanged, so other columns can have any name. Null text is treated as empty. Rows with a duplicate or null `doc_id`
are distinguished by their text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)


def clean_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def document_key(docs_df: DataFrame) -> Column:
    """Build the `document` key, a compact non-null struct of `doc_id` and a hash of the text."""
    doc_id = docs_df["doc_id"].cast("long")
    text_hash = xxhash64(docs_df["text"])
    return struct(doc_id.alias("doc_id"), text_hash.alias("text_hash")).alias(
        "document"
    )


def exclude_documents(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose document key is not in `keys_df.document`."""
    return docs_df.join(
        keys_df, document_key(docs_df) == keys_df["document"], "left_anti"
    )


def only(docs_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose document key is in `keys_df.document`."""
    return docs_df.join(
        keys_df, document_key(docs_df) == keys_df["document"], "left_semi"
    )


def held_out(n_folds: int = 5) -> Column:
    """Return whether `doc_id` is in the holdout fold, which no model trains on. A null id has no fold and yields null."""
    return crc32(col("doc_id").cast("string")) % n_folds == 0
