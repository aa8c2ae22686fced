"""Named queries over the warehouse tables: summaries, analyses, jobs."""
