"""A plain character-by-character mmCIF reader, written independently of the regex lexer, used as
the brute-force reference for parsing tests (quotes close before white space, `;` text fields
at line starts, `#` comments at token starts, `loop_` deals values to its tags in turn)."""

from __future__ import annotations

WS = " \t\n\x0b\f\r"


def tokens(text: str):
    """Yield (kind, text): kind is 'value' for delimited values, 'bare' for other tokens."""
    i, n = 0, len(text)
    while i < n:
        c = text[i]
        if c in WS:
            i += 1
            continue
        if c == "#":
            j = text.find("\n", i)
            i = n if j < 0 else j
            continue
        if c == ";" and (i == 0 or text[i - 1] == "\n"):
            j = text.find("\n;", i)
            if j >= 0:
                yield "value", text[i + 1:j]
                i = j + 2
                continue
        if c in "'\"":
            k = i + 1
            closed = False
            while True:
                j = text.find(c, k)
                if j < 0 or "\n" in text[i + 1:j]:
                    break
                if j + 1 == n or text[j + 1] in WS:
                    yield "value", text[i + 1:j]
                    i = j + 1
                    closed = True
                    break
                k = j + 1
            if closed:
                continue
        j = i
        while j < n and text[j] not in WS:
            j += 1
        yield "bare", text[i:j]
        i = j


def _is_value(tok) -> bool:
    kind, t = tok
    if kind == "value":
        return True
    low = t.lower()
    return not (t.startswith("_") or t.startswith("#") or low == "loop_" or low.startswith("data_"))


def parse(text: str):
    """-> (blocks, declarations): block header names, and (tag, values) in file order."""
    text = text.replace("\r\n", "\n").replace("\r", "\n")
    toks = list(tokens(text))
    blocks, decls = [], []
    i = 0
    while i < len(toks):
        kind, t = toks[i]
        if kind == "bare" and t.lower() == "loop_":
            j = i + 1
            tags = []
            while j < len(toks) and toks[j][0] == "bare" and toks[j][1].startswith("_"):
                tags.append(toks[j][1])
                j += 1
            if not tags:
                i += 1
                continue
            vals = []
            while j < len(toks) and _is_value(toks[j]):
                vals.append(toks[j][1])
                j += 1
            for k, tag in enumerate(tags):
                decls.append((tag, vals[k::len(tags)]))
            i = j
        elif kind == "bare" and t.startswith("_"):
            if i + 1 < len(toks) and _is_value(toks[i + 1]):
                decls.append((t, [toks[i + 1][1]]))
                i += 2
            else:
                i += 1
        else:
            if kind == "bare" and t.lower().startswith("data_"):
                blocks.append(t[5:])
            i += 1
    return blocks, decls


def parse_for_spec(text: str, tables: dict[str, list[str]]):
    """Blocks, values of configured tags (last declaration wins), per-table counts and the problem."""
    blocks, decls = parse(text)
    wanted = {t for tags in tables.values() for t in tags}
    values = {}
    for tag, vals in decls:
        if tag in wanted:
            values[tag] = vals
    counts, problem_table = {}, None
    for name in sorted(tables):
        sizes = [len(values[t]) for t in tables[name] if t in values]
        counts[name] = (len(sizes), min(sizes, default=0), max(sizes, default=0))
        if sizes and min(sizes) != max(sizes) and problem_table is None:
            problem_table = name
    problem = "ragged_loop" if problem_table else ("several_data_blocks" if len(blocks) > 1 else None)
    return {"n_blocks": len(blocks), "block_name": blocks[0] if blocks else None, "values": values,
            "counts": counts, "problem": problem, "problem_table": problem_table}
