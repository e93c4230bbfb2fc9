import pytest

WORDS = "the of river stone ledger winter quiet harbour market signal copper lantern orchard bridge meadow timber".split()


def prose(n: int, seed: int = 0) -> str:
    """Made-up text of n words, the same for the same seed."""
    state, out = seed * 7919 + 17, []
    for _ in range(n):
        state = (state * 1103515245 + 12345) % 2**31
        out.append(WORDS[(state >> 16) % len(WORDS)] + str((state >> 8) % 7))
    return " ".join(out)


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table, with columns whose names the operators use for themselves."""
    def build(rows):
        return spark.createDataFrame(
            [(i, text, lang, source, "x", 1, [2]) for i, text, lang, source in rows],
            "doc_id long, text string, lang string, source string, row string, size int, key array<int>")
    return build
