"""A small training set of hand-labelled blocks covering common page layouts.

Each row is (description, word count, linked word count, heading level, zone, is main text).
The pages are synthetic. They cover cases that a corpus's marked-up pages may lack, such as lists
of links inside an article.
"""

from shelfsync.llm.html_blocks import ARTICLE, FURNITURE, OUTSIDE

LAYOUTS = {
    "news story": [
        ("cookie notice", 24, 2, 0, FURNITURE, False),
        ("site name", 2, 2, 0, FURNITURE, False),
        ("menu item", 1, 1, 0, FURNITURE, False),
        ("menu item", 2, 2, 0, FURNITURE, False),
        ("headline", 9, 0, 1, ARTICLE, True),
        ("lead", 38, 0, 0, ARTICLE, True),
        ("paragraph", 64, 5, 0, ARTICLE, True),
        ("read-also link", 9, 7, 0, ARTICLE, False),
        ("paragraph", 51, 0, 0, ARTICLE, True),
        ("quotation", 7, 0, 0, ARTICLE, True),
        ("paragraph", 29, 3, 0, ARTICLE, True),
        ("share links", 4, 4, 0, ARTICLE, False),
        ("teaser heading", 2, 0, 3, FURNITURE, False),
        ("teaser", 8, 8, 0, FURNITURE, False),
        ("teaser", 21, 12, 0, FURNITURE, False),
        ("copyright", 9, 2, 0, FURNITURE, False),
    ],
    "blog post": [
        ("site name", 3, 3, 1, FURNITURE, False),
        ("motto", 7, 0, 0, FURNITURE, False),
        ("menu", 6, 6, 0, FURNITURE, False),
        ("headline", 5, 0, 2, ARTICLE, True),
        ("paragraph", 82, 4, 0, ARTICLE, True),
        ("subheading", 3, 0, 3, ARTICLE, True),
        ("sentence with a link", 8, 4, 0, ARTICLE, True),
        ("paragraph", 120, 0, 0, ARTICLE, True),
        ("advert", 14, 3, 0, FURNITURE, False),
        ("paragraph", 45, 16, 0, ARTICLE, True),
        ("tags", 5, 4, 0, ARTICLE, False),
        ("comments heading", 2, 0, 3, FURNITURE, False),
        ("commenter", 4, 2, 0, FURNITURE, False),
        ("comment", 33, 0, 0, FURNITURE, False),
        ("reply link", 1, 1, 0, FURNITURE, False),
        ("commenter", 4, 2, 0, FURNITURE, False),
        ("comment", 70, 0, 0, FURNITURE, False),
        ("reply link", 1, 1, 0, FURNITURE, False),
        ("credits", 5, 2, 0, OUTSIDE, False),
    ],
    "manual": [
        ("skip link", 3, 3, 0, OUTSIDE, False),
        ("contents entry", 4, 4, 0, FURNITURE, False),
        ("breadcrumbs", 7, 5, 0, FURNITURE, False),
        ("headline", 2, 0, 1, ARTICLE, True),
        ("paragraph", 22, 6, 0, ARTICLE, True),
        ("list item", 6, 0, 0, ARTICLE, True),
        ("list item", 3, 1, 0, ARTICLE, True),
        ("list item", 11, 0, 0, ARTICLE, True),
        ("subheading", 1, 0, 2, ARTICLE, True),
        ("paragraph", 57, 2, 0, ARTICLE, True),
        ("code", 12, 0, 0, ARTICLE, True),
        ("paragraph", 18, 0, 0, ARTICLE, True),
        ("previous page", 3, 3, 0, ARTICLE, False),
        ("next page", 12, 12, 0, ARTICLE, False),
        ("feedback question", 4, 0, 0, OUTSIDE, False),
        ("licence", 31, 4, 0, OUTSIDE, False),
    ],
    "wordy furniture": [
        ("site name", 3, 0, 1, FURNITURE, False),
        ("mission statement", 27, 0, 0, FURNITURE, False),
        ("notice heading", 4, 0, 2, FURNITURE, False),
        ("notice", 44, 0, 0, FURNITURE, False),
        ("section name", 2, 0, 1, FURNITURE, False),
        ("paragraph", 66, 0, 0, ARTICLE, True),
        ("closing line", 2, 0, 0, ARTICLE, True),
        ("comments heading", 1, 0, 2, FURNITURE, False),
        ("comment", 58, 0, 0, FURNITURE, False),
        ("sidebar heading", 3, 0, 3, FURNITURE, False),
        ("about the site", 35, 0, 0, FURNITURE, False),
        ("offer heading", 5, 0, 2, OUTSIDE, False),
        ("offer", 31, 0, 0, OUTSIDE, False),
        ("contact heading", 2, 0, 3, OUTSIDE, False),
        ("contact details", 17, 0, 0, OUTSIDE, False),
    ],
    "headline above a short note": [
        ("menu", 5, 5, 0, FURNITURE, False),
        ("headline", 3, 0, 1, OUTSIDE, True),
        ("sentence", 6, 0, 0, ARTICLE, True),
    ],
    "short note": [
        ("menu", 4, 4, 0, OUTSIDE, False),
        ("announcement", 12, 0, 0, OUTSIDE, False),
        ("headline", 6, 0, 1, ARTICLE, True),
        ("paragraph", 41, 0, 0, ARTICLE, True),
        ("address", 10, 0, 0, OUTSIDE, False),
    ],
    "headline above the article": [
        ("menu item", 1, 1, 0, FURNITURE, False),
        ("headline", 7, 0, 1, OUTSIDE, True),
        ("paragraph", 55, 2, 0, ARTICLE, True),
        ("paragraph", 26, 0, 0, ARTICLE, True),
        ("imprint link", 1, 1, 0, OUTSIDE, False),
    ],
    "encyclopaedia entry": [
        ("headline", 2, 0, 1, OUTSIDE, True),
        ("definition", 19, 4, 0, ARTICLE, True),
        ("paragraph", 73, 18, 0, ARTICLE, True),
        ("last edited", 11, 0, 0, OUTSIDE, False),
    ],
    "bare page": [
        ("headline", 4, 0, 1, ARTICLE, True),
        ("paragraph", 15, 0, 0, ARTICLE, True),
        ("paragraph", 95, 0, 0, ARTICLE, True),
        ("paragraph", 48, 0, 0, ARTICLE, True),
    ],
    "bare text": [("paragraph", 60, 0, 0, ARTICLE, True)],
    "index": [
        ("menu", 8, 8, 0, FURNITURE, False),
        ("list heading", 2, 0, 2, OUTSIDE, False),
        ("entry", 10, 10, 0, OUTSIDE, False),
        ("entry", 45, 40, 0, OUTSIDE, False),
        ("page numbers", 9, 8, 0, FURNITURE, False),
        ("copyright", 6, 0, 0, FURNITURE, False),
    ],
}
