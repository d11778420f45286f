SELECT * EXCLUDE (dump_time) FROM {{dumped_articles}}
