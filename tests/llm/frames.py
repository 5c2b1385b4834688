"""Small tables with odd rows."""

#: Names that the operators use inside, as extra columns of their input.
CLASHING = {"score": 1, "units": 2, "removed": 3, "doc": 4, "rank": 5, "hub": 6, "n": 7, "group": 8, "leaked": 9, "hash": 10}


def documents(spark, texts, first=0):
    rows = [(first + i, text, "en", "web", None if text is None else len(text), *CLASHING.values())
            for i, text in enumerate(texts)]
    extra = "".join(f", `{name}` int" for name in CLASHING)
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long" + extra)


def words(rng, n, vocabulary=5000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))
