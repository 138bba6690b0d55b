from touchline.cli import discover_jobs, main
from touchline.llm import jobs

if __name__ == "__main__":
    main(offered=discover_jobs(jobs))
