"""hirescope: job-posting analytics as Spark DataFrame transforms.

Raw scraped postings are cleaned and classified, split into a star schema
(one fact table, five dimensions and a posting-skill bridge), and analysed
for pay, skill demand, hiring trends and remote work. Every step is a plain
function from DataFrames to a DataFrame, so Catalyst plans the whole chain.
"""

__version__ = "0.1.0"
