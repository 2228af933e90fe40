from hazardcast.cli import main
from hazardcast.llm.queries import JOBS

main(jobs=JOBS, program="hazardcast.llm")
