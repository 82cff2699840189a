"""DataFrame operators: dedup, block numbering, offsets, changelogs, producing, users tables, questionnaires, handlers and sketches."""
