from stockwright.cli import main
from stockwright.jobs import discover_jobs
from stockwright.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries), program="stockwright.llm")
