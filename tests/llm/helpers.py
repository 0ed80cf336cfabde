"""Small frames of documents for the corpus tests."""

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, start=0, schema=DOCUMENT_SCHEMA):
    """Documents with ids from ``start``; an item is a text or (doc_id, text)."""
    rows = []
    for i, item in enumerate(texts):
        doc_id, text = item if isinstance(item, tuple) else (start + i, item)
        rows.append((doc_id, text, "en", f"src{i % 3}", None if text is None else len(text)))
    return spark.createDataFrame(rows, schema)


def base_digest(spans):
    import hashlib

    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
