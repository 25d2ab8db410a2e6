"""Jobs over a folder of sales tables: each reads the tables it needs and
returns (or writes) the result of one report, model or export."""
