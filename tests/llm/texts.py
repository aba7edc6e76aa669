"""Made-up texts with copies, edits and shared passages, and the classes that links form."""


def words(random, n):
    return [random.choice("the of and Alpha beta gamma delta zeta ßtraße naïve 日本 x1 x2 x3".split())
            + random.choice(["", "", "s", "ed", "ing", ","]) for _ in range(n)]


def corpus(random):
    """(doc_id, text) rows: long and short texts, edited copies of one text, nulls, repeated rows, a missing id."""
    shared, base = words(random, 90), words(random, 200)
    rows = [(i, " ".join(words(random, random.choice([3, 30, 120, 400])))) for i in range(20)]
    rows += [(20 + i, "\n".join(words(random, 40 + i) + shared[i % 5 :] + words(random, 30))) for i in range(10)]
    for i in range(14):
        copy = list(base)
        for _ in range(i):
            copy[random.randrange(200)] = f"edit{random.randrange(9)}"
        rows.append((40 + i, " ".join(copy)))
    rows += [(60, None), (61, ""), (62, " \t\n"), (63, "a b"), (64, "A B"), (65, " ".join(["again"] * 300))]
    rows += [(66, " ".join(words(random, 25000))), (67, "\x85odd\xa0space " * 60), (40, " ".join(base))]
    return [*rows, rows[21], (None, " ".join(base)), (None, "alone without an id")]


def classes(size, links):
    """Members of each connected class."""
    root = list(range(size))

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    found = {}
    for node in range(size):
        found.setdefault(find(node), []).append(node)
    return found.values()
