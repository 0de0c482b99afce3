"""Multi-step jobs: publishing, the stored history, star upserts, SQL views."""
