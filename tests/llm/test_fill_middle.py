"""Fill-in-the-middle texts against plain slicing; all texts are invented."""

import hashlib
import re
from collections import Counter

from solemetrics.llm import fill_middle

SCHEMA = "doc_id long, text string, n string, form string, units int, output string"
TEXTS = [None, "", "a", "naïve café — 東京 🙂 ñ", "has <P> inside", "has <S>", "ends with <M>", "<", "<P", "S><M", "🙂" * 3000, "lorem ipsum dolor " * 3000, *("plain text of some length " * i for i in range(1, 80))]


def test_texts_are_cut_where_the_draws_say_and_rebuilt(spark):
    docs = spark.createDataFrame([(i, t, "x", "y", 1, "z") for i, t in enumerate(TEXTS)], SCHEMA)
    made = fill_middle.fill_in_middle(docs)
    found = {r.doc_id: r for r in made.withColumn("again", fill_middle.restored()).collect()}
    forms = Counter()
    for key, text in enumerate(t or "" for t in TEXTS):
        digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        n = len(text)
        a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expected = "plain", None, None, text
        elif h[3] % 100 < 20:
            expected = "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
        else:
            expected = "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"
        r = found[key]
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.again) == (n, *expected, text)
        forms[r.form] += 1
    assert min(forms[x] for x in ("plain", "spm", "psm")) > 3
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_word_cuts_fall_between_words():
    text = " été  first\tsecond\n" + "third 🙂 " * 2000
    words = [m.start() for m in re.finditer(r"\S+", text)]
    cuts = fill_middle.CutFinder(text.encode(), "word")
    assert cuts.n_units == len(words)
    for k in (1, 2, 3, 500, 1999, 4002):
        assert cuts.after(k) == (len(text[: words[k]].encode()), words[k])
    assert cuts.after(0) == (0, 0) and cuts.after(len(words)) == (len(text.encode()), len(text))
