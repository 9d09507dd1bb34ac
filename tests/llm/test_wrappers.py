from daybatch.llm.wrappers import expression, extract_main_text, infer_wrapper, main_region, main_text


def page(title, paragraphs, links=2, notice=False):
    menu = "".join(f"<li><a href='/{i}'>L{i}</a></li>" for i in range(links))
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    cookies = "<div class='cookie-notice'>We use cookies</div>" if notice else ""
    return (
        f"<html><head><title>{title}</title><script>var a = '</p><p>no';</script></head><body><nav><ul>{menu}</ul></nav>"
        f"{cookies}<div id=content><h1>{title}</h1>{body}<form>Name <input></form></div>"
        f"<div class=comments><p>nice</p></div><footer>&copy; us</footer></body></html>"
    )


def test_wrapper_has_slots_optional_and_repeated_parts():
    wrapper = expression(infer_wrapper([page("A", ["x"], 3), page("B", ["y", "z"], 1, True)]))
    assert "(<li>#</li>)+" in wrapper and "(<p>#</p>)+" in wrapper
    assert "(<div.cookie-notice>We use cookies</div>)?" in wrapper
    assert "<h1>#</h1>" in wrapper


def test_main_text(spark):
    rows = [(i, f"http://host/{i}", page(f"Title {i}", [f"One &amp;\n <b>two</b>{i}", f"Last<br>line {i}"], i % 4 + 1, i % 2 == 0)) for i in range(12)]
    rows += [(20, "http://host/empty", ""), (21, "http://host/null", None), (22, None, page("Alone", ["text"])),
             (23, "http://other/x", "<article>Only <p>a part"), (24, "no url", "plain text"), (23, "http://other/x", "<article>Only <p>a part"),
             (25, "http://host/deep", "<div>" * 3000 + "deep"), (26, "http://long/", "<article>" + "<p>word" * 50_000)]
    pages = spark.createDataFrame([(*r, "h", "r") for r in rows], "page_id long, url string, html string, host string, region string")
    rows_out = extract_main_text(pages).collect()
    got = {r["page_id"]: r["text"] for r in rows_out}
    assert len(rows_out) == len(rows)
    for i in range(12):
        assert got[i] == f"Title {i}\nOne & two{i}\nLast line {i}"
    assert (got[20], got[21], got[22], got[23], got[24]) == ("", "", "Alone\ntext", "Only\na part", "plain text")
    assert got[25] == "deep" and got[26].count("word") == 50_000
    assert extract_main_text(pages.limit(0)).collect() == []


def test_headline_and_lead_beside_a_long_body_stay():
    pages = [
        f"<body><nav>Menu</nav><div id=content><h1>Title {i}</h1>\n<div class=lead>Lead {i}</div>\n"
        f"<div class=body>{f'long text {i} ' * 200}</div></div><footer>us</footer></body>" for i in range(4)
    ]
    region = main_region(infer_wrapper(pages))
    for i, page_ in enumerate(pages):
        assert main_text(page_, region).split("\n") == [f"Title {i}", f"Lead {i}", (f"long text {i} " * 200).strip()]


def test_layout_names_of_outer_elements_do_not_empty_the_page():
    for opening in ("<body class='post no-sidebar'>", "<body><div class='has-header-image'>", "<body><main class='with sidebar'>"):
        page_ = f"<html>{opening}<div class=sidebar>Links</div><h1>Title</h1><p>{'text ' * 50}</p>"
        assert main_text(page_, None).split("\n") == ["Title", ("text " * 50).strip()]


def test_text_that_few_pages_have_beside_the_usual_region_stays(spark):
    usual = "<body><nav>Menu</nav><div class=text><p>Part {0}</p></div></body>"
    rare = "<body><nav>Menu</nav><div class=text><p>Part {0}</p></div><section><p>Afterword {0}</p></section></body>"
    rows = [(i, f"http://host/{i}", (rare if i % 100 == 50 else usual).format(i)) for i in range(300)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in got} == {
        i: f"Part {i}\nAfterword {i}" if i % 100 == 50 else f"Part {i}" for i in range(300)
    }


def _texts(pages: list[str]) -> list[list[str]]:
    region = main_region(infer_wrapper(pages))
    return [main_text(p, region).split("\n") for p in pages]


def test_a_teaser_before_the_article_does_not_replace_it():
    pages = [
        f"<body><article class=card><p>Read also {i}</p></article><article class=post><h1>Title {i}</h1><p>{f'text {i} ' * 50}</p>"
        "</article></body>" for i in range(4)
    ]
    assert _texts(pages) == [[f"Title {i}", (f"text {i} " * 50).strip()] for i in range(4)]


def test_headline_in_a_header_and_running_text_under_a_common_name_stay():
    pages = [
        f"<body><header>Shop</header><article><header><h1>Title {i}</h1></header><p>Part {i}</p>"
        f"<section class=related-work><h2>Earlier</h2><p>Others did {i}, see <a href=x>this</a></p></section>"
        f"<div class=related><ul><li><a href=1>More {i}</a><li><a href=2>Even more</a></ul></div>"
        "<div class=comments>Nice</div></article><footer>us</footer></body>" for i in range(4)
    ]
    assert _texts(pages) == [[f"Title {i}", f"Part {i}", "Earlier", f"Others did {i}, see this"] for i in range(4)]


def test_an_article_among_very_many_different_parts_is_found():
    parts = "".join(f"<div class=x{chr(97 + i // 26)}{chr(97 + i % 26)}>Box</div>" for i in range(80))
    pages = [f"<body>{parts}<article class=post><p>Text {i} of its own</p></article></body>" for i in range(4)]
    assert _texts(pages) == [[f"Text {i} of its own"] for i in range(4)]
