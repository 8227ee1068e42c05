"""Small test corpora. All words, insults and benchmark items are synthetic."""

import random
import re

from veiljoin.storage.tables import create_literal_df

SYLLABLES = "ka lo mi ren tu sa vé do bri el on pa ß zu ny".split()
# Column names that the operators use for intermediate results.
INTERNAL_COLUMN_NAMES = (
    "row doc key id kept lines spans root bucket words size start copy place".split()
)


def create_docs_df(spark, rows):
    """Create a documents DataFrame from (id, text) pairs or from texts, using their index as id."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return create_literal_df(spark, pairs, "doc_id long, text string")


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in [*INTERNAL_COLUMN_NAMES, "a.b"])
    )


def assert_extra_columns_kept(rows):
    assert rows and all(
        row[name] == name for row in rows for name in [*INTERNAL_COLUMN_NAMES, "a.b"]
    )


class TextGenerator:
    """Seeded random text generator with a skewed word frequency distribution."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def word(self):
        return "".join(
            self.random.choices(SYLLABLES, k=self.random.choice([1, 2, 3, 3, 4]))
        )

    def words(self, count):
        return [self.word() for _ in range(count)]

    def text(self, num_words):
        return " ".join(self.words(num_words))

    def edited(self, text, num_edits=1):
        words = text.split(" ")
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = f"x{self.random.getrandbits(40):x}"
        return " ".join(words)


def edge_case_rows(first_id=1000):
    """Return rows with null and duplicate ids and texts, plus blank, Unicode and very long text."""
    generator = TextGenerator(99)
    duplicate_text = generator.text(80)
    texts = [
        None,
        "",
        " \t\r\n ",
        "one",
        "a" * 3000,
        "漢字" * 400,
        "Ünï cödé 🙂 \x00 <|endoftext|>",
    ]
    texts.append("\n".join(generator.text(400) for _ in range(60)))
    return [
        *enumerate(texts, first_id),
        (first_id + 20, duplicate_text),
        (first_id + 20, duplicate_text),
        (first_id + 21, generator.text(30)),
        (first_id + 21, generator.text(40)),
        (None, generator.text(50)),
        (None, None),
        (-(2**63), generator.text(9)),
        (2**63 - 1, generator.text(9)),
    ]


def get_python_operators(spark, action):
    """Return the Python operators in the physical plans of all queries triggered by ``action``."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = status_store.executionsList(
            max(status_store.executionsCount() - 60, 0), 60
        )
        executions = map(recent.apply, range(recent.size()))
        return {query.executionId(): query for query in executions}

    before = get_recent_executions()
    action()
    new_plans = [
        query.physicalPlanDescription()
        for n, query in get_recent_executions().items()
        if n not in before
    ]
    assert new_plans
    return re.findall(r"\w*(?:EvalPython|InArrow|InPandas)", " ".join(new_plans))
