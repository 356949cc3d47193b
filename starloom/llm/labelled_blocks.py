"""Labelled text blocks from which the main-text classifier learns.

The pages are made up after common layouts.  Each row is one block in page order:
region (main, side or none: what the enclosing elements say), kind (text or
heading), words, words inside links, and whether the block is main text.
"""

PAGES = """
# article element, with menu, advert and footer around it
side text 1 1 0
side text 1 1 0
side text 2 2 0
side text 9 0 0
main heading 7 0 1
main text 54 0 1
main text 2 0 1
main text 80 3 1
main text 1 0 1
main text 31 0 1
side text 12 0 0
side text 45 2 0

# article with a list of related links and reader comments
side text 3 3 0
main heading 5 0 1
main text 12 0 1
main text 65 0 1
main text 4 0 1
main text 8 8 0
main text 6 6 0
main text 9 9 0
side text 60 0 0
side text 33 0 0
side text 5 2 0

# very short article between long notices
side text 70 2 0
side text 40 0 0
main heading 3 0 1
main text 6 0 1
main text 3 0 1
side text 52 0 0
side text 25 1 0

# plain page without hints: menu, prose, footer
none text 1 1 0
none text 1 1 0
none text 2 2 0
none heading 6 0 1
none text 48 0 1
none text 73 2 1
none text 11 0 1
none text 29 0 1
none text 4 3 0
none text 5 1 0

# table layout without hints
none text 4 4 0
none text 3 3 0
none text 6 5 0
none heading 9 0 1
none text 90 4 1
none text 120 0 1
none text 18 1 1
none text 2 2 0
none text 3 2 0

# list of links without hints
none text 5 5 0
none text 7 7 0
none text 6 6 0
none text 8 8 0
none text 4 0 0
none text 6 6 0
none text 5 5 0

# single-page text without hints
none heading 4 0 1
none text 22 0 1
none text 9 0 1
none text 35 1 1
none text 3 0 1
none text 41 0 1

# encyclopedia article, many links in the prose
main heading 2 0 1
main text 64 18 1
main text 91 25 1
main heading 3 0 1
main text 40 12 1
main text 3 3 0
main text 2 2 0
main text 4 4 0
side text 14 6 0

# article without heading right after the menu, with links between its paragraphs
side text 2 2 0
side text 1 1 0
main text 30 0 1
main text 4 0 1
main text 6 6 0
main text 3 0 1
main text 25 0 1
main text 5 5 0
main text 8 0 1

# one-line articles
side text 3 3 0
main text 2 0 1
side text 4 4 0
main text 5 0 1
side text 2 2 0

# page without hints: prose right after the menu, address line after links
none text 2 2 0
none text 3 3 0
none text 40 0 1
none text 6 0 1
none text 26 0 1
none text 3 3 0
none text 4 0 0
none text 2 2 0
none text 3 0 0

# press review: paragraphs of which about half is linked
side text 1 1 0
main heading 3 0 1
main text 34 17 1
main text 52 21 1
main text 27 15 1
main text 44 24 1
main text 7 7 0
main text 5 5 0
side text 6 2 0

# page without hints: short heading between menu and prose, linked paragraph
none text 1 1 0
none text 2 2 0
none heading 1 0 1
none text 38 0 1
none text 36 18 1
none text 17 0 1
none text 1 1 0

# page without hints: two short headings
none text 2 2 0
none text 1 1 0
none heading 2 0 1
none text 19 0 1
none heading 1 0 1
none text 33 2 1
none text 2 2 0
none text 3 0 0
"""
