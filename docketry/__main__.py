from docketry.cli import main

main()
