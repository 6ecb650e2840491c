import hashlib
import re
from collections import defaultdict

from feedlines.llm.exact_dedup import exact_duplicates
from tests.llm.texts import all_of, documents, rows


def test_copies_against_brute_force(spark):
    groups = defaultdict(list)
    made = rows()
    for r in made:
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or "")].append(r[0])
    want = sorted((i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
                  for t, ids in groups.items() for i in ids)
    assert sorted(tuple(r.values()) for r in all_of(exact_duplicates(documents(spark)))) == want
    assert exact_duplicates(documents(spark, [])).count() == 0
