"""Handwritten HTML test pages that mimic common site layouts.

Uppercase placeholders mark main content blocks. Lowercase placeholders mark boilerplate.
"""

import re

from tests.llm.corpus import random_text

_WORDS = {"T": 6, "H": 2, "I": 3, "J": 4, "K": 5, "A": 48, "B": 66, "C": 21, "D": 35}
_TEXTS = {
    key: random_text(key, num_words)
    for key, num_words in (_WORDS | {"s": 3, "n": 19, "r": 90}).items()
}
_LINKS = "".join(
    f'<li><a href="/{index}">{random_text(index, 2)}</a></li>' for index in range(5)
)

_TEMPLATES = {
    "blog": """<header id=masthead class=site-header><p class=site-title>{s}</p></header>
        <div id=primary><main id=main><article class="post-7 post hentry">
        <header class=entry-header>
        <h1 class=entry-title>{T}</h1></header><div class=entry-content><p>{A}<p>{B}</div></article>
        </main></div><div id=secondary class=widget-area><h2>{s}</h2><ul>{links}</ul></div>""",
    "blog with replies": """<main><article><h1>{T}</h1><p>{A}</p></article><div class=comments-area>
        <h2>{s}</h2><ol class=comment-list><li><article class=comment-body><footer>{s}</footer>
        <div class=comment-content><p>{r}</p></div></article></li></ol></div></main>""",
    "news": """<nav><ul>{links}</ul></nav><article><h1>{T}</h1><p class=standfirst>{C}</p><figure>
        <img src=a><figcaption>{K}</figcaption></figure><p>{A}</p>
        <div class="ad-slot ad-slot--inline">{s}</div><p>{B}</p></article><footer>{n}</footer>""",
    "news with a teaser": """<article><h1>{T}</h1><p>{A}</p><aside class=related><h3>{s}</h3>
        <a href=/x>{n}</a></aside><p>{B}</p><p>{C}</p></article>""",
    "documentation": """<div class=sidebar><ul>{links}</ul></div><div class=body role=main>
        <section id=getting-started><h1>{T}</h1><p>{A}</p><section id=search-syntax><h2>{H}</h2>
        <p>{C}</p><pre>{J}</pre></section><section id=login-flow><h2>{I}</h2><p>{D}</p></section>
        </section></div><div class=footer>{n}</div>""",
    "highlighted code": """<main><h1>{T}</h1><p>{A}</p><pre><code><span class=comment>{K}</span>
        </code></pre><p>{C}</p></main>""",
    "encyclopedia": """<div id=content><h1 id=firstHeading>{T}</h1><div id=bodyContent><p>{A}</p>
        <h2><span id=Social_life>{H}</span></h2><p>{B}</p><h2><span id=Legacy>{I}</span></h2>
        <p>{C}</p></div></div><div id=navigation><ul>{links}</ul></div>""",
    "medicine": """<main><article><h1>{T}</h1><section id=uses><h2>{H}</h2><p>{A}</p></section>
        <section id=side-effects><h2>{I}</h2><ul><li>{J}<li>{K}</ul><p>{D}</p></section></article>
        <div class=disclaimer>{n}</div></main>""",
    "paper": """<article><h1>{T}</h1><section id=methods><h2>{H}</h2><p>{A}</p></section>
        <section id=results><h2>{I}</h2><p>{B}</p></section><section id=discussion><h2>{J}</h2>
        <p>{D}</p></section></article>""",
    "recipe": """<header><ul>{links}</ul></header><article class=recipe><h1>{T}</h1><p>{C}</p>
        <h2>{H}</h2><ul><li>{I}<li>{J}<li>{K}</ul><ol><li>{A}<li>{D}</ol>
        <div class=newsletter-signup><p>{n}</p><input></div></article>""",
    "questions": """<nav><ul>{links}</ul></nav><main><h1>{T}</h1><dl><dt>{J}<dd>{A}<dt>{K}<dd>{B}
        </dl></main><footer><p>{n}</footer>""",
    "data table": """<article><h1>{T}</h1><p>{A}</p><table><tr><th>{H}<th>{I}<tr><td>{J}<td>{K}
        </table><p>{C}</p></article><aside>{r}</aside>""",
    "interview": """<div class=story><h1>{T}</h1><p><b>{K}</b></p><p>{A}</p><p><b>{J}</b></p>
        <p>{B}</p></div><div class=trending><h3>{s}</h3><ol>{links}</ol></div>""",
    "quotation": """<main><h1>{T}</h1><p>{A}</p><blockquote><p>{C}</p></blockquote><p>{D}</p>
        <nav class=pagination><ul>{links}</ul></nav></main>""",
    "consent first": """<div id=cookie-consent role=dialog><h2>{s}</h2><p>{r}</p></div>
        <main><h1>{T}</h1><p>{C}</p></main>""",
    "utility classes": """<div class="flex h-12"><ul>{links}</ul></div><div class="mx-auto prose">
        <h1 class="text-3xl">{T}</h1><p class="mt-4">{A}</p><p class="mt-4">{B}</p></div>
        <footer class="text-sm">{n}</footer>""",
    "block names": """<div class=c-header>{s}</div><div class=c-article><h1 class=c-article__title>
        {T}</h1><div class=c-article__body><p>{A}</p><div class=c-advert__label>{s}</div><p>{B}</p>
        </div></div><div class=c-footer__legal>{n}</div>""",
    "roles": """<div role=banner>{n}</div><div role=navigation><ul>{links}</ul></div><div role=main>
        <h2>{T}</h2><p>{A}</p></div><div role=complementary><p>{r}</div>""",
    "custom elements": """<site-header>{n}</site-header><main><h1>{T}</h1><p>{A}</p>
        <ad-unit>{n}</ad-unit><p>{D}</p></main><site-footer>{n}</site-footer>""",
    "sponsored link": """<article><h1>{T}</h1><p>{A} <a class=sponsored href=/buy>{s}</a></p>
        <p>{B}</p></article>""",
    "advert label": """<article><h1>{T}</h1><p>{A}</p><p><small class=ad-label>{s}</small></p>
        <p>{B}</p></article>""",
    "advert with blocks": """<article><h1>{T}</h1><p>{A}</p><ins class=advert><div>{n}</div>
        <div>{s}</div></ins><p>{B}</p></article>""",
    "nested spans": """<article><h1>{T}</h1><p><span class=notice><span>{s}</span> {n}</span> {A}
        </p><p>{B}</p></article>""",
    "share buttons": """<article><h1>{T}</h1><p>{A}</p><p>{D}</p><span class=share-buttons>
        <a href=/1>{s}</a> <a href=/2>{s}</a></span></article>""",
    "named terms": """<article><h1><span class=brand-name>{T}</span></h1><p>{A}</p>
        <p><em class=legal-term>{C}</em></p></article>""",
    "breadcrumbs": """<main><ol class=breadcrumb>{links}</ol><h1>{T}</h1><p>{A}</p><p>{B}</p>
        <ul class=tags>{links}</ul></main>""",
    "plain": "<h1>{T}</h1><p>{A}</p><h2>{H}</h2><p>{B}</p><hr><footer>{n}</footer>",
    "line breaks": """<div id=menu><ul>{links}</ul></div><div id=content><h2>{T}</h2>{A}<br><br>{B}
        <br><br>{C}</div><div id=copyright>{n}</div>""",
    "deep sections": """<article><h1>{T}</h1><section><h2>{H}</h2><section><h3>{I}</h3><p>{A}</p>
        </section><section><h3>{J}</h3><p>{C}</p></section></section></article>""",
    "contact form": """<main><h1>{T}</h1><p>{A}</p><form action=/send><fieldset><legend>{s}</legend>
        <p>{n}</p><textarea>{s}</textarea></fieldset></form></main>""",
    "grid": """<nav class="navbar navbar-dark"><ul>{links}</ul></nav><div class=container>
        <div class=row><div class=col-md-8><h1>{T}</h1><p class=lead>{C}</p><p>{A}</p><p>{B}</p>
        </div><div class=col-md-4>
        <div class=card><h5>{s}</h5><ul>{links}</ul></div></div></div></div>""",
    "linked title": """<header><a href=/>{s}</a></header><article><h1><a href=/7>{T}</a></h1>
        <p>{A}</p></article><footer>{n}</footer>""",
    "page header": """<nav><ul>{links}</ul></nav><main><div class=page-header><h1>{T}</h1></div>
        <p>{A}</p><p>{C}</p></main>""",
    "no article": """<header><h1>{s}</h1></header><nav><ul>{links}</ul></nav><main></main>
        <aside><p>{r}</p></aside><footer><p>{n}</p></footer>""",
    "only comments": "<nav><ul>{links}</ul></nav><div id=comments><p>{r}</p><p>{n}</p></div>",
    "embedded thread": """<article><h1>{T}</h1><p>{D}</p></article><div id=reader_thread>
        <div><b>{s}</b><p>{r}</p></div><div><b>{s}</b><p>{n}</p></div></div>""",
}

# HTML snippets to insert between two paragraphs of an article.
_BOILERPLATE_SNIPPETS = {
    "network advert": "<ins class=adsbygoogle data-ad-client=x>{n}</ins>",
    "labelled advert": "<div aria-label=Advertisement><p>{n}</p></div>",
    "advert slot": "<div data-ad-slot=7>{n}</div>",
    "advertising": "<div class=advertising><h4>{s}</h4><p>{n}</p></div>",
    "run-together advert": "<div class=adbox>{n}</div>",
    "run-together comments": "<ol class=commentlist><li><b>{s}</b><p>{r}</p></ol>",
    "run-together notice": "<div id=cookiebar>{n}</div>",
    "test id": "<div data-testid=newsletter-promo><p>{n}</p></div>",
    "marked-up comment": "<div itemprop=comment><p>{n}</p></div>",
    "paywall": "<div class=paywall><h3>{s}</h3><p>{n}</p></div>",
    "notice paragraph": "<p class=notice>{n}</p>",
    "comment paragraph": "<p class=comment>{n}</p>",
    "banner": "<div class=banner>{n}</div>",
    "advert in a list": "<ul><li>{J}<li class=sponsored>{s}<li>{K}</ul>",
    "contents": "<div class=toc><ul>{links}</ul></div>",
    "heading class": "<h2 class=section-header>{H}</h2>",
    "section header": "<section><header><h2>{H}</h2></header><p>{D}</p></section>",
    "linked heading": "<h2><a href=#one>{I}</a></h2>",
    "linked paragraph": "<p><a href=/study>{K}</a></p>",
    "sources": "<h2>{H}</h2><ol><li><a href=/1>{J}</a><li><a href=/2>{K}</a></ol>",
    "header row": "<table><tr class=header><th>{H}<th>{I}<tr class=odd><td>{J}<td>{K}</table>",
    "topic class": "<section class=side-effects><h2>{H}</h2><p>{D}</p></section>",
    "topic label": '<section aria-label="Legal history"><h2>{H}</h2><p>{D}</p></section>',
    "topic paragraph": "<p id=social-contract>{D}</p>",
    "topic figure": "<figure id=fig-market-share><img src=a><figcaption>{K}</figcaption></figure>",
    "topic table": "<table id=search-results-2020><tr><td>{J}<td>{K}</table>",
    "folded part": "<details><summary>{I}</summary><p>{D}</p></details>",
    "footnotes": "<div class=footnotes><ol><li id=fn1><p>{C}</p></li></ol></div>",
    "callout": "<div class=callout><p>{C}</p></div>",
}
_TEMPLATES |= {
    name: "<nav><ul>{links}</ul></nav><main><article><h1>{T}</h1><p>{A}</p>"
    + f"{snippet}<p>{{B}}</p></article></main><footer>{{n}}</footer>"
    for name, snippet in _BOILERPLATE_SNIPPETS.items()
}

# Maps each page name to its HTML and expected main text.
SITE_PAGES = {
    name: (
        template.format(links=_LINKS, **_TEXTS),
        "\n".join(_TEXTS[key] for key in re.findall(r"\{([A-Z])\}", template)),
    )
    for name, template in _TEMPLATES.items()
}
