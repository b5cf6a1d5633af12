"""Statistical models of retention, revenue and attendance. All are fitted on the full history, without sampling."""
