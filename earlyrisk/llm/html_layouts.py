"""Synthetic training pages for the extractor, for use when no hand-labelled data is available.

Each page places filler text in a random, realistic layout, so its main text is
known by construction. The model uses text lengths and structure rather than
words, so filler text is sufficient and the model is language-independent.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from earlyrisk.llm.batches import Columns, map_batches
from earlyrisk.llm.html_tree import CUE_WORDS

# Semantic HTML tags for the page roles that have one.
_LANDMARK_TAGS = {
    "navigation": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "related": "aside",
}
# Class names for layout containers; some are deliberately misleading.
_CONTAINER_NAMES = [
    "",
    "",
    "",
    "wrapper",
    "container",
    "row",
    "page",
    "content",
    "main",
    "has-sidebar",
    "ad-free",
]


def generate_synthetic_pages(
    spark: SparkSession, count: int, seed: int = 0
) -> DataFrame:
    """Generate ``count`` labelled pages with columns ``html`` and ``main_text``."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            pages = [
                _SyntheticPage(f"{seed}:{page_id}").page()
                for page_id in batch["id"].to_pylist()
            ]
            yield {
                "html": [html for html, _ in pages],
                "main_text": [text for _, text in pages],
            }

    return map_batches(
        spark.range(count, numPartitions=4),
        generate_batches,
        "html string, main_text string",
    )


class _SyntheticPage:
    """Builds one random page whose sections may be marked with landmark tags, descriptive class names, or neither."""

    def __init__(self, seed: str):
        self._random = random.Random(seed)
        self._landmarks, self._names = self._random.choice(
            [(1, 1), (1, 1), (0.5, 0.9), (0, 1), (0, 0.6), (0, 0)]
        )
        self._paragraph_words = self._random.choice(
            [6, 20, 40, 40, 70, 120] if self._names == 1 else [25, 50, 100]
        )
        self._clutter = self._random.choice([0.3, 1, 1, 1])
        self._paragraph_tag = self._random.choice(["p"] * 8 + ["div", "br"])
        self._main: list[str] = []

    def page(self) -> tuple[str, str]:
        main_column = self._some(0.2, self._menu, self._advert, self._notice)
        if self._names < 1 or self._chance(0.92):
            title = self._title() if self._chance(0.2) else ""
            main_column += title + self._article(with_title=not title)
        main_column += self._some(
            0.3, self._related, self._advert, self._form
        ) + self._some(0.45, self._comments)
        columns = [
            self._boxed(main_column),
            *[self._sidebar() for _ in range(self._random.choice([0, 1, 1, 2]))],
        ]
        self._random.shuffle(columns)
        middle = self._boxed("".join(columns))
        if self._chance(0.08):
            middle = f"<table><tr>{''.join(f'<td>{column}</td>' for column in columns)}</tr></table>"
        top = self._some(0.7, self._header, self._menu) + self._some(
            0.3, self._notice, self._advert
        )
        bottom = self._some(
            0.15, self._advert, self._notice, self._form, self._comments
        )
        bottom += self._some(0.9, self._footer)
        page_template = "<form><input>{}</form>" if self._chance(0.03) else "{}"
        return page_template.format(self._boxed(top + middle + bottom)), "\n".join(
            self._main
        )

    def _article(self, with_title: bool) -> str:
        title = self._title() if with_title and self._chance(0.85) else ""
        sections = [
            self._section() for _ in range(self._random.choice([1, 1, 1, 2, 4]))
        ]
        body = (
            "".join(f"<section>{part}</section>" for part in sections)
            if self._chance(0.2)
            else "".join(sections)
        )
        body = self._part("content", body) if self._chance(0.4) else body
        extras = self._some(
            0.15 * self._names,
            self._share_links,
            self._related,
            self._footer,
            self._comments,
        )
        tag = (
            self._random.choice(["article", "article", "main"])
            if self._chance(self._landmarks)
            else None
        )
        return self._part("content", title + body + extras, tag)

    def _title(self) -> str:
        tag = self._random.choice(["h1"] * 6 + ["h2"])
        title = f"<{tag}>{self._kept(self._words(1, 14))}</{tag}>"
        if self._chance(0.2 * self._names):
            title += f'<p class="{self._random.choice(["byline", "post-meta"])}">{self._words(2, 8)}</p>'
        return self._random.choice(
            [title] * 5 + [f"<header>{title}</header>", f"<div>{title}</div>"]
        )

    def _section(self) -> str:
        blocks = (
            [f"<h2>{self._kept(self._words(1, 8))}</h2>"] if self._chance(0.3) else []
        )
        blocks.append(self._paragraph())
        builders = [
            self._paragraph,
            self._list,
            self._quotation,
            self._table,
            self._interruption,
        ]
        n_blocks = self._random.choice([0, 1, 2, 3, 5, 8, 14])
        return "".join(
            blocks
            + [
                build()
                for build in self._random.choices(
                    builders, [20, 1, 1, 0.4, 2], k=n_blocks
                )
            ]
        )

    def _paragraph(self) -> str:
        words = self._kept(
            self._words(
                1, 1 + int(2 * self._random.expovariate(1 / self._paragraph_words))
            )
        ).split()
        if self._chance(0.25):
            start = self._random.randrange(len(words))
            link_span = slice(start, start + self._random.choice([1, 2, 4, 12]))
            words[link_span] = [f"<a href=/>{' '.join(words[link_span])}</a>"]
        text, tag = " ".join(words), self._paragraph_tag
        return f"{text}<br><br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def _list(self) -> str:
        return f"<ul>{self._repeat(2, 5, lambda: f'<li>{self._kept(self._words(1, 16))}</li>')}</ul>"

    def _quotation(self) -> str:
        templates = [
            "<blockquote><p>{}</p></blockquote>",
            "<pre>{}</pre>",
            "<figure><figcaption>{}</figcaption></figure>",
        ]
        return self._random.choice(templates).format(self._kept(self._words(2, 40)))

    def _table(self) -> str:
        def build_row() -> str:
            return f"<tr>{self._repeat(2, 3, lambda: f'<td>{self._kept(self._words(1, 4))}</td>')}</tr>"

        return f"<table>{self._repeat(1, 3, build_row)}</table>"

    def _interruption(self) -> str:
        """Build in-article boilerplate that is identifiable only by its class name, links or form controls."""
        named = self._part(
            self._random.choice(["advert", "notice", "sidebar"]),
            self._prose(3, 50),
            names=1,
        )
        unnamed = self._random.choice(
            [self._related(), self._form(), self._part("advert", self._link(3, 14))]
        )
        return named if self._chance(0.7 * self._names) else unnamed

    def _header(self) -> str:
        tag = self._random.choice(["h1", "div", "div", "p"])
        name = self._random.choice([self._link, self._words])(1, 4)
        tagline = self._prose(3, 25) if self._chance(0.4) else ""
        return self._part(
            "header",
            f"<{tag}>{name}</{tag}>{tagline}{self._some(0.4, self._menu, self._form)}",
        )

    def _menu(self) -> str:
        return self._part("navigation", self._links(1, 2))

    def _share_links(self) -> str:
        return self._part("details", self._words(0, 2) + self._links(1, 2))

    def _related(self) -> str:
        def build_teaser() -> str:
            tag = "article" if self._landmarks == 1 else "div"
            return f"<{tag}><h3>{self._link(3, 9)}</h3>{self._prose(8, 30)}</{tag}>"

        entries = (
            self._repeat(1, 4, build_teaser)
            if self._chance(0.4)
            else self._links(3, 10)
        )
        return self._part("related", f"<h3>{self._words(0, 3)}</h3>{entries}")

    def _advert(self) -> str:
        return self._part(
            "advert",
            self._random.choice(
                [self._prose(1, 60), self._prose(0, 20) + self._link(2, 8)]
            ),
        )

    def _notice(self) -> str:
        action = self._random.choice(["", "<button>ok</button>", self._link(1, 3)])
        return self._part("notice", self._prose(8, 60) + action)

    def _form(self) -> str:
        fields = self._repeat(
            1, 2, lambda: f"<label>{self._words(0, 3)}</label><input>"
        )
        return self._part(
            "form", f"{self._prose(0, 30)}{fields}<button>go</button>", "form"
        )

    def _sidebar(self) -> str:
        def build_about() -> str:
            return self._boxed(
                f"<h3>{self._words(0, 3)}</h3>{self._repeat(1, 2, lambda: self._prose(8, 60))}"
            )

        return self._part(
            "sidebar",
            self._some(
                0.45, build_about, self._related, self._menu, self._advert, self._form
            ),
        )

    def _comments(self) -> str:
        tag = self._random.choice(["div", "div", "li", "article"])
        max_words = self._random.choice([20, 60, 150])
        author_template = self._random.choice(
            ["", "<div>{}</div>", "<b>{}</b>", "<h4>{}</h4>", "<a href=/>{}</a>"]
        )
        reply_link = self._random.choice(["", self._link(1, 1)])
        class_attr = ' class="comment"' if self._chance(0.8 * self._names) else ""

        def build_comment() -> str:
            text = self._repeat(1, 2, lambda: f"<p>{self._words(2, max_words)}</p>")
            return f"<{tag}{class_attr}>{author_template.format(self._words(1, 5))}{text}{reply_link}</{tag}>"

        thread = f"<h2>{self._words(0, 3)}</h2>{self._repeat(1, 6, build_comment)}{self._some(0.3, self._form)}"
        return self._part("comments", thread, self._random.choice(["div", "section"]))

    def _footer(self) -> str:
        legal_text = self._random.choice(["© {}", "<p>© {}</p>", "<p>{}</p>"]).format(
            self._words(2, 50)
        )
        return self._part("footer", self._some(0.5, self._menu) + legal_text)

    def _part(
        self,
        role: str,
        content: str,
        tag: str | None = None,
        names: float | None = None,
    ) -> str:
        tag = tag or (
            _LANDMARK_TAGS.get(role, "div") if self._chance(self._landmarks) else "div"
        )
        has_cue = self._chance(names or self._names) and (
            tag in ("div", "section") or self._chance(0.3)
        )
        class_name = self._random.choice(CUE_WORDS[role].split()) if has_cue else "c1"
        if self._chance(0.1 * has_cue):
            class_name += (
                self._random.choice([" has-comments", " tag-social"])
                if role == "content"
                else "-content"
            )
        return f'<{tag} class="{class_name}">{content}</{tag}>'

    def _boxed(self, content: str) -> str:
        for _ in range(self._random.choice([0, 0, 0, 1, 1, 2])):
            content = f'<div class="{self._random.choice(_CONTAINER_NAMES) if self._names else ""}">{content}</div>'
        return content

    def _links(self, min_words: int, max_words: int) -> str:
        wrapper, item = self._random.choice(
            [("<ul>{}</ul>", "<li>{}</li>"), ("{}", "{} | "), ("{}", "<div>{}</div>")]
        )
        return wrapper.format(
            self._repeat(2, 6, lambda: item.format(self._link(min_words, max_words)))
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a href=/>{self._words(min_words, max_words)}</a>"

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._random.choice(["{} ", "<p>{}</p>"]).format(
            self._words(min_words, max_words)
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"{self._random.getrandbits(20):x}"
            for _ in range(self._random.randint(min_words, max_words))
        )

    def _kept(self, text: str) -> str:
        self._main.append(f"© {text}" if self._chance(0.01) else text)
        return self._main[-1]

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        shuffled = self._random.sample(builders, len(builders))
        return "".join(
            build() for build in shuffled if self._chance(probability * self._clutter)
        )

    def _repeat(self, min_count: int, max_count: int, build: Callable[[], str]) -> str:
        return "".join(
            build() for _ in range(self._random.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
