"""A small synthetic dataset for training main-text extraction when no labelled pages are available.

Pages combine common site components in three markup styles: semantic tags, semantic class names, or
neither. Some pages in the last style also have no nesting, so a block can only be classified from its
neighbours. The text is filler, since the classifier never sees the words.
"""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps page component class names to their semantic HTML tags, where one exists.
_TAGS = {
    "content": "article",
    "footer": "footer",
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
}

_PASSAGE_WEIGHTS = {
    "long": 8,
    "short": 4,
    "linked": 3,
    "mostly link": 1,
    "subheading": 2,
    "list": 1,
    "table": 1,
    "quote": 1,
}


def generate_example_pages(
    spark: SparkSession, count: int = 1_500, seed: int = 0
) -> DataFrame:
    """Generate synthetic pages with an ``html`` column and its ``main_text`` label."""
    rng = Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_PageGenerator(rng).page() for _ in range(count)])
    )


class _PageGenerator:
    def __init__(self, rng: Random):
        self._random = rng
        self._style = rng.choice(["tags", "names", "neither"])
        self._paragraph = rng.choice(
            ["<p>{}</p>"] * 4 + ["<div>{}</div>", "{}<br><br>"]
        )
        self._flat = self._style == "neither" and self._chance(0.35)
        self._site = self._filler("site", 1, 4)
        self._main_blocks: list[str] = []

    def page(self) -> dict[str, str]:
        headline = self._main(1, 14, "news")
        story = self._story(headline)
        columns = [self._maybe(0.6, self._sidebar()), story]
        self._random.shuffle(columns)
        if self._chance(0.15):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        top = self._some(self._notice(), self._header(), self._menu(), self._advert())
        bottom = self._some(self._advert(), self._form(), self._notice()) + self._maybe(
            0.9, self._footer()
        )
        title = self._random.choice(
            [headline, f"{headline} | {self._site}"] * 4 + [self._site]
        )
        body = self._wrapped(0.4, top + self._wrapped(0.5, "".join(columns)) + bottom)
        if self._flat:
            body = (
                top + story + self._some(self._menu(), self._teasers()) + self._footer()
            )
        body = story if self._chance(0.2) else body
        return {
            "html": f"<title>{title}</title><body>{body}</body>",
            "main_text": " ".join(self._main_blocks),
        }

    def _story(self, headline: str) -> str:
        heading = self._random.choice(
            ["<h1>{}</h1>"] * 6 + ["<h2>{}</h2>", "<header><h1>{}</h1></header>", ""]
        )
        has_summary = heading and not self._flat and self._chance(0.2)
        if not heading:
            self._main_blocks.remove(headline)
        if has_summary:
            heading = f"<div>{heading}<p>{self._main(5, 40)}</p></div>"
        if self._style == "tags" and self._chance(0.25):
            return f"<article>{heading.format(headline)}{self._paragraph.format(self._main(1, 12))}</article>"
        opening = self._paragraph.format(self._main(60 if has_summary else 10, 120))
        sections = [opening + self._several(0, 5, self._passage)]
        sections += (
            self._several(1, 5, self._passage)
            for _ in range(self._random.choice([0, 0, 1, 2, 3]))
        )
        if self._chance(0.6) and not self._flat:
            wrapper = self._random.choice(
                ["<section>{}</section>", '<div class="x">{}</div>']
            )
            wrapper = (
                "<div>{}</div>"
                if self._style == "tags" and self._chance(0.4)
                else wrapper
            )
            first_wrapper = self._random.choice([wrapper] * 4 + ["{}"])
            sections = [
                first_wrapper.format(sections[0]),
                *map(wrapper.format, sections[1:]),
            ]
        article = heading.format(headline) + self._wrapped(0.3, "".join(sections))
        trailing_html = self._maybe(0.3, self._related()) + self._maybe(
            0 if self._flat else 0.5, self._comments()
        )
        if self._chance(0.3):
            return self._part("content", article + trailing_html)
        tag = "main" if self._style == "tags" else "div"
        return self._wrapped(0.4, self._part("content", article) + trailing_html, tag)

    def _passage(self) -> str:
        weights = _PASSAGE_WEIGHTS | dict.fromkeys(
            ["advert", "related"], int(not self._flat)
        )
        match self._random.choices(list(weights), list(weights.values()))[0]:
            case "long":
                return self._paragraph.format(self._main(15, 200))
            case "short":
                return self._paragraph.format(self._main(1, 15))
            case "linked":
                return self._paragraph.format(
                    f"{self._main(2, 40)} {self._link(self._main(1, 8))} {self._main(1, 30)}"
                )
            case "mostly link":
                return self._paragraph.format(
                    f"{self._main(1, 4)} {self._link(self._main(2, 12))} {self._main(1, 3)}"
                )
            case "subheading":
                return f"<h2>{self._main(1, 8)}</h2>" + self._paragraph.format(
                    self._main(5, 120)
                )
            case "list":
                return f"<ul>{self._several(2, 6, lambda: f'<li>{self._main(1, 20)}</li>')}</ul>"
            case "table":
                rows = self._several(
                    2, 4, lambda: f"<tr><td>{self._main(1, 4)}<td>{self._main(1, 6)}"
                )
                return f"<table>{rows}</table>"
            case "quote":
                return self._wrapped(
                    1,
                    self._main(3, 60),
                    self._random.choice(["blockquote", "pre", "figcaption"]),
                )
            case "advert":
                return (
                    self._advert()
                    if self._style != "neither"
                    else self._part("ad", self._link(self._frame(2, 12)))
                )
        return self._related()

    def _header(self) -> str:
        name = self._random.choice(["<h1>{}</h1>", "<div>{}</div>", "<h2>{}</h2>"])
        name = name.format(self._random.choice([self._link(self._site), self._site]))
        tagline = self._maybe(0.5, f"<p>{self._frame(2, 16)}</p>")
        return self._part("header", name + tagline + self._maybe(0.4, self._menu()))

    def _menu(self) -> str:
        return self._part("menu", self._links(1, 3))

    def _related(self) -> str:
        return self._part(
            "related",
            self._maybe(0.5, f"<h3>{self._frame(1, 3)}</h3>") + self._links(1, 12),
        )

    def _teasers(self) -> str:
        def generate_teaser() -> str:
            return self._wrapped(
                0.5,
                f"<h4>{self._link(self._frame(2, 9))}</h4><p>{self._frame(6, 40)}</p>",
            )

        return self._several(1, 4, generate_teaser)

    def _sidebar(self) -> str:
        about = f"<h3>{self._frame(1, 3)}</h3><p>{self._frame(8, 70)}</p>"
        return self._part(
            "sidebar", self._some(about, self._links(1, 9), self._teasers())
        )

    def _comments(self) -> str:
        author = self._random.choice(
            ["", "<div>{}</div>", "<h4>{}</h4>", f"<p>{self._link('{}')} frame</p>"]
        )
        tag = self._random.choice(["div", "div", "li"])

        def generate_comment() -> str:
            return f"<{tag}>{author.format(self._frame(1, 5))}<p>{self._frame(4, 110)}</p></{tag}>"

        return self._part(
            "comments",
            self._maybe(0.7, f"<h2>{self._frame(1, 3)}</h2>")
            + self._several(1, 6, generate_comment),
        )

    def _advert(self) -> str:
        text = f"{self._frame(1, 40)} {self._maybe(0.5, self._link('frame'))}"
        return self._part("ad", self._wrapped(0.4, text, "p"))

    def _notice(self) -> str:
        text = self._wrapped(
            0.6,
            f"{self._frame(8, 60)} {self._maybe(0.6, self._link(self._frame(1, 3)))}",
            "p",
        )
        return self._part("notice", text)

    def _form(self) -> str:
        return f"<form><p>{self._frame(2, 25)}</p><label>{self._frame(1, 4)}</label><input></form>"

    def _footer(self) -> str:
        links = self._maybe(1 if self._flat else 0.5, self._links(1, 3))
        return self._part("footer", links + self._wrapped(0.6, self._frame(2, 50), "p"))

    def _part(self, name: str, content: str) -> str:
        """Wrap a component in the page's markup style, occasionally omitting the semantic tag or class name."""
        if self._flat:
            return f"<hr>{content}<hr>"
        if self._style == "neither" or (
            name not in ("ad", "comments") and self._chance(0.1)
        ):
            return f'<div class="x{self._random.randrange(30)}">{content}</div>'
        tag = _TAGS.get(name) if self._style == "tags" else None
        return (
            f"<{tag}>{content}</{tag}>"
            if tag
            else f'<div class="{name}">{content}</div>'
        )

    def _links(self, min_words: int, max_words: int) -> str:
        layouts = [
            ("<ul>{}</ul>", "<li>{}</li>"),
            ("<p>{}</p>", "{} | "),
            ("{}", "<div>{}</div>"),
        ]
        wrapper, item = self._random.choice(layouts)
        return wrapper.format(
            self._several(
                2, 7, lambda: item.format(self._link(self._frame(min_words, max_words)))
            )
        )

    def _main(self, min_words: int, max_words: int, word: str = "story") -> str:
        self._main_blocks.append(self._filler(word, min_words, max_words))
        return self._main_blocks[-1]

    def _frame(self, min_words: int, max_words: int) -> str:
        return self._filler("frame", min_words, max_words)

    def _filler(self, word: str, min_words: int, max_words: int) -> str:
        return " ".join(
            [word] * round(min_words * (max_words / min_words) ** self._random.random())
        )

    @staticmethod
    def _link(text: str) -> str:
        return f'<a href="/">{text}</a>'

    def _several(self, min_count: int, max_count: int, generate) -> str:
        return "".join(
            generate() for _ in range(self._random.randint(min_count, max_count))
        )

    def _some(self, *parts: str) -> str:
        return "".join(self._random.sample(parts, self._random.randint(0, len(parts))))

    def _wrapped(self, probability: float, content: str, tag: str = "div") -> str:
        return (
            f"<{tag}>{content}</{tag}>"
            if self._chance(probability) and not (self._flat and tag == "div")
            else content
        )

    def _maybe(self, probability: float, content: str) -> str:
        return content if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
