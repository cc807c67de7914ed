"""Generate synthetic labelled training pages by rendering an unlabelled corpus in varied layouts.

Layouts use landmark tags, descriptive class names or meaningless class names, so that the model
learns to use markup where it is informative and to fall back on text and position otherwise.
"""

from collections.abc import Callable, Sequence
from html import escape
from itertools import batched
from random import Random

LABEL_ATTRIBUTE = "data-label"

# Maps each page section to its landmark tag, if HTML has one, and commonly used class names.
_PARTS = {
    "article": ("article", "post entry-content story article-body content"),
    "main": ("main", "main main-content primary"),
    "header": ("header", "header site-header masthead topbar"),
    "menu": ("nav", "nav menu navbar breadcrumbs"),
    "sidebar": ("aside", "sidebar widget related rail"),
    "footer": ("footer", "footer site-footer legal"),
    "notice": ("div", "cookie-banner notice consent alert"),
    "advert": ("div", "ad advert sponsored promo"),
    "comments": ("section", "comments discussion replies"),
    "share": ("div", "share social tags"),
}
_PARAGRAPH_FORMS = ("<p>{}</p>", "<div>{}</div>", "<div><p>{}</p></div>", "{}<br><br>")
_TITLE_FORMS = (
    "<h1>{}</h1>",
    "<header><h1>{}</h1></header>",
    "<div><h1>{}</h1></div>",
    "<h2>{}</h2>",
    "",
)

# Longer texts are split into multiple paragraphs to bound the page size.
_PARAGRAPH_CHARS = 2000


def generate_synthetic_pages(
    texts: Sequence[str], seed: int, num_pages: int
) -> list[str]:
    """Generate ``num_pages`` HTML pages from ``texts``, labelled with ``LABEL_ATTRIBUTE``."""
    splits = (
        (text, start)
        for text in texts
        for start in range(0, len(text), _PARAGRAPH_CHARS)
    )
    paragraphs = [text[start : start + _PARAGRAPH_CHARS] for text, start in splits]
    rng = Random(seed)
    return [_PageGenerator(paragraphs, rng).page() for _ in range(num_pages)]


class _PageGenerator:
    def __init__(self, paragraphs: Sequence[str], rng: Random):
        self._paragraphs, self._random = paragraphs, rng
        self._style = rng.choice(["landmarks", "landmarks", "names", "mixed", "bare"])
        self._in_cells = self._chance(0.25)
        self._paragraph_form = rng.choices(_PARAGRAPH_FORMS, [12, 2, 1, 1])[0]

    def page(self) -> str:
        content = self._some(self._menu, self._advert, share=0.2) + self._article()
        after = self._some(
            self._share, self._comments, self._sidebar, self._advert, self._form
        )
        if self._chance(0.3):
            content = self._part("main", content + after)
            after = ""
        elif self._chance(0.3):
            content = self._part("main", content)
        before = self._some(
            self._header, self._menu, self._notice, self._advert, self._sidebar
        )
        footer = self._some(self._footer, share=0.85) + self._some(
            self._notice, share=0.15
        )
        return f"<html><body>{before}{content}{after}{footer}</body></html>"

    def _article(self) -> str:
        num_blocks = self._random.choice([1, 1, 2, 3, 5, 8, 14])
        if self._chance(0.05):
            return self._loose_article(num_blocks)
        title = self._random.choices(_TITLE_FORMS, [12, 2, 2, 2, 2])[0].format(
            self._words(1, 12)
        )
        sections = batched(
            (self._article_block() for _ in range(num_blocks)),
            self._random.choice([2, 14]),
        )
        wrapper = self._random.choices(
            ["{}", "<div>{}</div>", "<section>{}</section>"], [4, 1, 1]
        )
        content = title + "".join(
            wrapper[0].format("".join(section)) for section in sections
        )
        return self._part("article", content, "main")

    def _loose_article(self, num_paragraphs: int) -> str:
        """Render an article without a container element."""
        blocks = [
            ("h1", self._words(1, 12)),
            *[("p", self._prose()) for _ in range(num_paragraphs)],
        ]
        return "".join(
            f'<{tag} {LABEL_ATTRIBUTE}="main">{text}</{tag}>' for tag, text in blocks
        )

    def _article_block(self) -> str:
        if self._chance(0.7):
            return self._paragraph()
        heading = self._random.choice(["h2", "h3"])
        options = [
            f"<{heading}>{self._words(1, 8)}</{heading}>{self._paragraph()}",
            f"<p>{self._words(1, 8)}</p>",
            f"<ul>{self._several(lambda: f'<li>{self._words(2, 20)}</li>')}</ul>",
            f"<blockquote>{self._random.choice([self._paragraph(), self._prose()])}</blockquote>",
            f"<pre>{self._words(3, 30)}</pre>",
            f"<div>{self._prose()}</div>",
            f"<table><tr>{self._several(lambda: f'<td>{self._words(1, 5)}</td>')}</tr></table>",
            self._paragraph() + self._inset(),
        ]
        return self._random.choice(options)

    def _inset(self) -> str:
        """Render in-article boilerplate. Without descriptive markup, only its links identify it."""
        if self._style in ("bare", "mixed"):
            return self._share()
        return self._random.choice(
            [self._advert, self._share, self._sidebar, self._comments]
        )()

    def _paragraph(self) -> str:
        link = self._link() if self._chance(0.15) else ""
        return self._paragraph_form.format(f"{self._prose()} {link}")

    def _header(self) -> str:
        template = self._random.choice(["<h1>{}</h1>", "<div>{}</div>", "{}"])
        site_name = template.format(
            self._link() if self._chance(0.6) else self._words(1, 3)
        )
        return self._part("header", site_name + self._some(self._remark, self._menu))

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _share(self) -> str:
        return self._part("share", self._links())

    def _sidebar(self) -> str:
        items = (
            self._several(self._teaser, 1, 4) if self._chance(0.3) else self._links(10)
        )
        return self._part("sidebar", self._title() + self._some(self._remark) + items)

    def _teaser(self) -> str:
        tag = (
            "div" if self._style == "bare" else self._random.choice(["div", "article"])
        )
        return f"<{tag}><h3>{self._link(8)}</h3><p>{self._sentence()}</p></{tag}>"

    def _footer(self) -> str:
        template = self._random.choice(
            ["&copy; {}", "<p>&copy; {}</p>", "{}", "<p>{}</p>"]
        )
        return self._part(
            "footer", self._some(self._links) + template.format(self._sentence())
        )

    def _notice(self) -> str:
        return self._part(
            "notice", self._remark() + self._some(self._button, self._link)
        )

    def _advert(self) -> str:
        return self._part("advert", self._remark() + self._some(self._link))

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 4)}</label><input>{self._button()}"
        return f"<form>{self._some(self._remark)}{fields}</form>"

    def _comments(self) -> str:
        tag = self._random.choice(
            ["div", "div", "li", "article"][: 3 + (self._style != "bare")]
        )
        author_template = self._random.choice(
            ["", "<b>{}</b>", "<div>{}</div>", '<a href="/">{}</a>']
        )

        def render_comment() -> str:
            text = self._random.choice([self._sentence(), self._prose()])
            return f"<{tag}>{author_template.format(self._words(1, 3))}<p>{text}</p></{tag}>"

        return self._part(
            "comments", self._title() + self._several(render_comment, 1, 4)
        )

    def _part(self, section_type: str, content: str, label: str = "other") -> str:
        tag, class_names = _PARTS[section_type]
        style = self._style
        if style == "mixed":
            style = self._random.choice(["landmarks", "names", "bare"])
        if style == "bare" and self._in_cells:
            return f'<table><tr><td {LABEL_ATTRIBUTE}="{label}">{content}</td></tr></table>'
        if style == "bare":
            tag = "div"
            class_name = f"c{self._random.randrange(100)}"
        elif style == "names" or tag in ("div", "section"):
            tag = "div"
            class_name = self._random.choice(class_names.split())
        else:
            class_name = ""
        return (
            f'<{tag} class="{class_name}" {LABEL_ATTRIBUTE}="{label}">{content}</{tag}>'
        )

    def _links(self, max_words: int = 2) -> str:
        if self._chance(0.6):
            return (
                f"<ul>{self._several(lambda: f'<li>{self._link(max_words)}</li>')}</ul>"
            )
        return f"<div>{self._several(lambda: self._link(max_words) + ' ')}</div>"

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _button(self) -> str:
        return f"<button>{self._words(1, 2)}</button>"

    def _title(self) -> str:
        return self._random.choice(["", "<h2>{}</h2>", "<h3>{}</h3>"]).format(
            self._words(1, 3)
        )

    def _remark(self) -> str:
        return self._random.choice(["{}", "<p>{}</p>"]).format(self._sentence())

    def _sentence(self) -> str:
        return self._words(3, 30) + self._random.choice(["", ".", "."])

    def _prose(self) -> str:
        return escape(self._random.choice(self._paragraphs))

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        return escape(
            " ".join(self._random.choice(self._paragraphs).split(" ", count)[:count])
        )

    def _several(
        self, render: Callable[[], str], min_count: int = 2, max_count: int = 5
    ) -> str:
        return "".join(
            render() for _ in range(self._random.randint(min_count, max_count))
        )

    def _some(self, *renderers: Callable[[], str], share: float = 0.45) -> str:
        shuffled = self._random.sample(renderers, len(renderers))
        return "".join(render() for render in shuffled if self._chance(share))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
