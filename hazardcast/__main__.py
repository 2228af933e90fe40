from hazardcast.cli import main

main()
