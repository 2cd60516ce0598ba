"""Page layouts labelled by hand, from which the main-text model learns.

``data-main`` marks an element whose text belongs to the article, ``data-rest``
one inside it that doesn't. The words are filler: a star stands for a
paragraph, a plus for a sentence and a hash for a label of one to four words.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

LAYOUTS = [
    """<header class="site-header"><a href="/">#</a><nav><ul><li><a href="/a">#</a><li><a href="/b">#</a><li><a href="/c">#</a></ul></nav></header>
    <main><article data-main><h1>#</h1><p>*</p><p>+</p><h2>#</h2><p>*</p><p>#.</p><ul><li>+</li><li>+</li></ul><p>+</p></article></main>
    <aside class="sidebar"><h3>#</h3><ul><li><a href="/d">#</a></li><li><a href="/e">+</a></li></ul></aside>
    <footer>&copy; # <a href="/imprint">#</a> &middot; +</footer>""",
    """<nav><ul><li><a href="/x">#</a></li><li><a href="/y">#</a></li></ul></nav><div class="ad">+</div>
    <article data-main><h1>+</h1><p><b>+<br><p>+</p><p>*</p><p>#.</p><div class="ad" data-rest>+</div><p>*</p></article><footer>&copy; # &middot; *</footer>""",
    """<div id="top"><div id="logo">#</div><div id="menu"><a href="/1">#</a> | <a href="/2">#</a> | <a href="/3">#</a></div></div>
    <div id="wrapper"><div id="content"><div class="post" data-main><h2>#</h2><div class="entry"><p>*</p><p>*</p><blockquote>+</blockquote><p>+</p></div></div>
    <div id="comments" class="comments"><h3>#</h3><div class="comment"><span class="author">#</span><p>+</p></div><div class="comment"><p>*</p></div>
    <form action="/reply"><label>#</label><textarea>#</textarea><button>#</button></form></div></div>
    <div id="sidebar"><div class="widget"><h4>#</h4><p>+</p></div></div></div><div id="footer"><p>+</p></div>""",
    """<div class="cookie-banner" role="dialog"><p>+</p><button>#</button></div><div class="header"><ul class="nav"><li><a href="/1">#</a></li></ul></div>
    <div class="page"><div class="article-body" data-main><h1>#</h1><p class="lead">+</p><p>*</p><pre>#</pre><p>*</p>
    <div class="share" data-rest><a href="/s">#</a> <a href="/t">#</a></div><p>*</p></div>
    <div class="related"><h3>#</h3><a href="/r">+</a><a href="/q">+</a></div></div><div class="newsletter"><p>+</p><form><input><button>#</button></form></div>""",
    """<header><h1><a href="/">#</a></h1><p>+</p></header><main data-main><h2>#</h2><p>*</p><table><tr><th>#</th><th>#</th></tr><tr><td>#</td><td>+</td></tr></table><p>*</p></main>
    <section class="comments"><h2>#</h2><ol><li><p>*</p></li><li><p>+</p></li></ol></section><footer><nav><a href="/p">#</a><a href="/t">#</a></nav><p>#</p></footer>""",
    """<table><tr><td><a href="/1">#</a><br><a href="/2">#</a><br><a href="/3">#</a></td><td data-main><h1>#</h1><p>*</p><p>*</p><p>+</p></td>
    <td><p><a href="/ad">+</a></p></td></tr></table><p><a href="/back">#</a> #</p>""",
    """<div><ul><li><a href="/1">#</a></li><li><a href="/2">#</a></li><li><a href="/3">#</a></li></ul></div><div data-main><h1>+</h1><p>*</p><p>+ <a href="/i">#</a> +</p><p>*</p><p>#</p></div>
    <div><p>&copy; # #</p></div>""",
    """<div class="breadcrumb"><a href="/">#</a> &gt; <a href="/k">#</a></div><section class="story" data-main><header><h1>+</h1></header><p>+</p><figure><figcaption>+</figcaption></figure><p>*</p><h3>#</h3><p>*</p></section>
    <div class="advert sponsored"><p>*</p></div><div class="user-comments"><p>+</p><p>*</p></div><div class="legal notice"><p>*</p></div>""",
    """<div role="banner"><p>#</p></div><div role="navigation"><p><a href="/n">#</a></p></div><div role="main" data-main><p>*</p><p>+</p><p>*</p></div>
    <div role="complementary"><p>+</p><p><a href="/m">#</a></p></div><div role="contentinfo"><p>+</p></div>""",
    """<div class="notice alert"><p>+</p></div><article data-main><header><h1>#</h1></header><p>+</p><aside data-rest><h4>#</h4><p>+</p></aside><p>*</p><p>*</p><footer data-rest><p>#</p></footer></article>
    <form class="search"><p>#</p></form><div class="popup modal subscribe"><p>+</p></div>""",
]

_WORDS = (
    "water river the of and to stone a in old house is light that was winter for on are with as at be this have from "
    "people or one had by but some what there we can out other were all your when up use how said each she which their "
    "time if will way about many then them would write like so these her long make thing see him two has look more day"
).split()


def labelled_pages(copies: int = 6, seed: int = 3) -> Iterator[str]:
    """Every layout ``copies`` times with other words; every second time without class, id and role."""
    draw = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join(draw.choices(_WORDS, k=draw.randint(least, most)))

    def filler(match: re.Match) -> str:
        if match[0] == "#":
            return words(1, 4).capitalize()
        count = 1 if match[0] == "+" else draw.randint(2, 12)
        return " ".join(words(4, 16).capitalize() + "." for _ in range(count))

    for copy in range(copies):
        for layout in LAYOUTS:
            page = layout if copy % 2 == 0 else re.sub(r' (class|id|role)="[^"]*"', "", layout)
            yield "<html><body>" + re.sub(r"[*+]|#(?![\w;])", filler, page) + "</body></html>"
