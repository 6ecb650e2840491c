from feedlines.llm.decontaminate import find_leaks, tile
from tests.llm.texts import all_of, documents, prose, rows


def plain_tiles(item, text, shortest):
    """Greedy string tiling by comparing everything with everything."""
    item, text, tiles = list(item), list(text), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] is not None:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < shortest:
            return tiles
        tiles.append((i, j, n))
        item[i:i + n], text[j:j + n] = [None] * n, [None] * n


def test_tiles_against_brute_force():
    import random
    for seed in range(60):
        rng = random.Random(seed)
        item = [rng.randrange(4) for _ in range(rng.randrange(1, 30))]
        text = [rng.randrange(5) for _ in range(rng.randrange(1, 50))]
        cut = rng.randrange(len(item))
        text += item[cut:] + item[:cut]
        assert tile(item, text, 3) == plain_tiles(item, text, 3)


def test_reordered_and_partial_passages(spark):
    item = prose(20, 40)
    words = item.split()
    swapped = " ".join(words[20:] + ["between"] + words[:20]).upper()
    made = rows() + [(200, prose(21, 900) + " " + item + " " + prose(22, 9), None, None, 0),
                     (201, "start, " + swapped, None, None, 0), (202, " ".join(words[:25]), None, None, 0),
                     (203, " ".join(w for pair in zip(words, words[::-1]) for w in pair), None, None, 0)]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "Two words"), (5, item)],
                                      "item_id long, text string")
    got = all_of(find_leaks(documents(spark, made), benchmark))
    assert sorted((r["doc_id"], r["item_id"], r["coverage"]) for r in got) == [
        (28, 4, 1.0), (200, 1, 1.0), (200, 5, 1.0), (201, 1, 1.0), (201, 5, 1.0)]
    assert all(sum(t["words"] for t in r["tiles"]) == (2 if r["item_id"] == 4 else 40) for r in got)
    assert find_leaks(documents(spark, []), benchmark).count() == 0
    assert find_leaks(documents(spark), benchmark.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    texts = ["So what is DNA?", "what DNA is", "他说：水的沸点是多少度？然后走了。", "水的度", "", None, "ราคาน้ำมันวันนี้เท่าไร"]
    benchmark = spark.createDataFrame([(1, "What is DNA"), (2, "水的沸点是多少度"), (3, "沸点"), (4, "?!"),
                                       (5, "น้ำมันวันนี้"), (6, prose(20, 40))], "item_id long, text string")
    docs = documents(spark, [(i, t, None, None, 0) for i, t in enumerate(texts)])
    got = {(r["doc_id"], r["item_id"], r["coverage"]) for r in all_of(find_leaks(docs, benchmark))}
    assert got == {(0, 1, 1.0), (2, 2, 1.0), (2, 3, 1.0), (6, 5, 1.0)}
