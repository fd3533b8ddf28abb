from worklens.llm import html_text


def paragraphs(name, count, size):
    return [f"{name} {i} " + "word " * size + "end" for i in range(count)]


def marked(texts):
    return "".join(f"<p>{text}</p>" for text in texts)


def test_articles_stay_whole_around_their_parts():
    first, second = paragraphs("first", 6, 40), paragraphs("second", 4, 40)
    page = f"<article><h1>Head</h1><p>Intro</p><div>{marked(first)}</div></article>"
    assert html_text.main_text(page) == "\n".join(["Head", "Intro", *first])
    for outer in ("article", "main", "div"):
        page = f"<nav>Home</nav><{outer}><h1>Head</h1><section>{marked(first)}</section><section>{marked(second)}</section></{outer}>"
        assert html_text.main_text(page) == "\n".join(["Head", *first, *second])
    assert html_text.main_text(f"<div><h1>Head</h1><div>{marked(first)}</div></div>") == "\n".join(["Head", *first])


def test_one_long_paragraph_keeps_the_short_ones_around_it():
    before, after = paragraphs("before", 6, 8), paragraphs("after", 6, 8)
    texts = [*before, "long " * 2000 + "end", *after]
    assert html_text.main_text(f"<body>{marked(texts)}</body>") == "\n".join(texts)
