"""The jobs: warehouse tables, quality checks, reports and maintenance."""
